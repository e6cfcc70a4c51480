"""Multi-step pipelines that read and write data and maintain the ledger. Each is safe to interrupt and restart."""
