"""Entry point for `python -m quaybook`. See `quaybook.cli`."""

from quaybook.cli import main

if __name__ == "__main__":
    main()
