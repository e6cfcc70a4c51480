"""Join jobs to their stored files and parse the API pages they contain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, count, substring_index

from quaybook.operators.columns import select_by_name
from quaybook.operators.events import flatten_entities, flatten_events, explode_items
from quaybook.operators.joins import can_broadcast
from quaybook.schemas import API_ENTITY_SCHEMA, API_EVENT_SCHEMA
from quaybook.sources.json_pages import VALIDATION_COLUMNS, parse_page_ids, parse_pages

# A parser replaces the `content` column with its parsed data and passes the other columns through.
Parser = Callable[[DataFrame], DataFrame]

# When at least this fraction of objects is requested, parsing all of them is cheaper than shuffling their raw content.
PARSE_BEFORE_JOIN_MIN_FRACTION = 0.5


def unparsed(files: DataFrame) -> DataFrame:
    return files


def join_objects(
    requested: DataFrame, objects: DataFrame, parse: Parser = unparsed
) -> DataFrame:
    """Inner join on `file_path` and apply `parse`. Objects from other sources and endpoints are filtered out on read."""
    folder = substring_index("file_path", "/", 2)
    ((requested_count, folders),) = requested.agg(
        count("*"), collect_set(folder)
    ).collect()
    return join_and_parse(
        requested,
        requested_count,
        objects.filter(folder.isin(folders)),
        parse,
        ["file_path"],
    )


def join_and_parse(
    requested: DataFrame,
    requested_count: int,
    objects: DataFrame,
    parse: Parser,
    on: list[str],
) -> DataFrame:
    """Join the requested rows to their objects and parse them, in the order that minimizes shuffled bytes.

    A small request uses a broadcast join, then repartitions so parsing runs on all cores rather than the few that read
    the files. If most files are requested, as in a rebuild, they are parsed before the join and only their records
    are shuffled. Otherwise the join runs first, so only requested files are parsed. All strategies return the same rows.
    """
    spark = objects.sparkSession
    if can_broadcast(spark, requested_count):
        matched = objects.join(broadcast(requested), on)
        return parse(
            matched.repartition(spark.sparkContext.defaultParallelism, "file_path")
        )
    if requested_count >= PARSE_BEFORE_JOIN_MIN_FRACTION * objects.count():
        return parse(objects).join(requested, on)
    return parse(objects.join(requested, on))


def read_stored_files(
    jobs: DataFrame, objects: DataFrame, *columns: str, parse: Parser = unparsed
) -> DataFrame:
    """Return the given columns of each job that has a stored object, with the output of `parse` for its `content`."""
    files = join_objects(
        select_by_name(jobs, [*columns, "file_path"]),
        objects.select("file_path", "content"),
        parse,
    )
    return select_by_name(
        files, [*columns, *(name for name in files.columns if name != "file_path")]
    )


def read_stored_events(jobs: DataFrame, objects: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event on the jobs' valid pages: the given job columns, `list_position` and the event columns."""

    def parse(files: DataFrame) -> DataFrame:
        return flatten_events(
            explode_items(
                parse_pages(files, "events", API_EVENT_SCHEMA).drop(*VALIDATION_COLUMNS)
            )
        )

    return read_stored_files(jobs, objects, *columns, parse=parse)


def read_stored_entities(
    jobs: DataFrame, objects: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Like `read_stored_events`, but for attractions or venues."""

    def parse(files: DataFrame) -> DataFrame:
        return flatten_entities(
            explode_items(
                parse_pages(files, endpoint, API_ENTITY_SCHEMA).drop(
                    *VALIDATION_COLUMNS
                )
            )
        )

    return read_stored_files(jobs, objects, *columns, parse=parse)


def read_stored_ids(
    jobs: DataFrame, objects: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Return one row per job with a valid page: the given job columns and the page's `ids`, in their original order."""

    def parse(files: DataFrame) -> DataFrame:
        return (
            parse_page_ids(files, endpoint)
            .filter("reason IS NULL")
            .drop(*VALIDATION_COLUMNS)
        )

    return read_stored_files(jobs, objects, *columns, parse=parse)
