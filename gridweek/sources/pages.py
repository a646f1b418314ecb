"""Parser for landed energy feed pages. Each input row is one attempt to fetch a page of a paginated JSON collection."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    nullifzero,
    posexplode_outer,
    struct,
    substring_index,
    timestamp_add,
    try_parse_json,
    try_variant_get,
    when,
)

from gridweek.functions.columns import struct_expr
from gridweek.functions.parsing import (
    parse_feed_timestamp,
    parse_finite_double,
    parse_utc_offset_minutes,
    parse_unsigned_int,
)
from gridweek.operators.ranges import explode_range
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage

REQUEST_COLUMNS = ("item_id", "request_id", "source_name", "classification", "run_date")

# Random key that cannot collide with a response body. It marks the start and end of the JSON wrapper around the body.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"

# Schema of the page fields to read. Numbers may be quoted or unquoted, so they are read as strings.
_MEMBERS_SCHEMA = (
    "array<struct<validfrom: string, volume: string, emissionfactor: string>>"
)
_PAGE_SCHEMA = f"struct<`hydra:member`: {_MEMBERS_SCHEMA}, `hydra:view`: struct<`hydra:last`: string>, {_SENTINEL_FIELD}: int>"
_MEMBERS_PATH = '$["hydra:member"]'
_LAST_LINK_PATH = '$["hydra:view"]["hydra:last"]'
_PAGE_PARAMETER = "&page="
_HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_PAGE_COLUMNS = ("page_id", *REQUEST_COLUMNS, "page_no")


def decode(pages_df: DataFrame) -> DataFrame:
    """Decode each page into its ``members`` (with string fields) and ``last_page``, or a rejection ``reason``.

    A page is valid if it was fetched successfully and is a single well-formed JSON object with a list of
    members. An unquoted ``NaN`` or ``Infinity`` is not valid JSON, so it makes the page malformed.
    """
    is_http_ok = col("status_code") == _HTTP_OK
    # Spark's JSON parsers stop after the first value, so wrap the body to detect trailing content.
    wrapped_body = when(
        is_http_ok,
        concat(
            lit(f'{{"{_SENTINEL_FIELD}":['),
            "body",
            lit(f',{{"{_SENTINEL_FIELD}":1}}]}}'),
        ),
    )
    typed_json = from_json(
        wrapped_body,
        f"{_SENTINEL_FIELD} array<{_PAGE_SCHEMA}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    pages_df = pages_df.withColumn("typed", typed_json)
    # from_json also fails on well-formed pages that do not match the schema, e.g. when a member is a number.
    # Only the pages it fails on fall back to the slower, schemaless variant parser.
    pages_df = pages_df.withColumn(
        "untyped", when(col("typed.damaged").isNotNull(), try_parse_json(wrapped_body))
    )
    pages_df = pages_df.withColumn(
        "content", coalesce(_extract_typed_content(), _extract_variant_content())
    )

    members = col("content.members")
    last_link = col("content.last_link")
    last_page = when(
        last_link.contains(_PAGE_PARAMETER),
        parse_unsigned_int(substring_index(last_link, _PAGE_PARAMETER, -1)),
    )
    reason = (
        when(isnull("status_code"), "timeout")
        .when(~is_http_ok, concat(lit("status "), "status_code"))
        .when(isnull("body"), "no body")
        .when(isnull("content"), "malformed JSON")
        .when(isnull(members), "no member list")
    )
    return pages_df.select(
        *_PAGE_COLUMNS,
        members.alias("members"),
        nullifzero(last_page).alias("last_page"),
        reason.alias("reason"),
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per member, numbered from 1 within each page. Pages without members keep one row.

    Valid members have a ``time``. Invalid members and pages have a ``reason``.
    """
    members_df = decode(pages_df).select(
        "*", posexplode_outer("members").alias("position", "member")
    )
    is_invalid_member = col("position").isNotNull() & isnull("time")
    return members_df.withColumn(
        "time", parse_feed_timestamp("member.validfrom")
    ).select(
        *_PAGE_COLUMNS,
        "last_page",
        (col("position") + 1).alias("member_no"),
        "time",
        parse_finite_double("member.volume").alias("volume"),
        parse_finite_double("member.emissionfactor").alias("emissionfactor"),
        when(is_invalid_member, col("member.validfrom")).alias("bad_stamp"),
        coalesce("reason", when(is_invalid_member, "invalid time")).alias("reason"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the members with a valid timestamp."""
    return parsed_df.where(col("time").isNotNull()).drop(
        "last_page", "bad_stamp", "reason"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected members and pages with their reasons. ``member_no`` is null for page-level rejections."""
    return parsed_df.where(col("reason").isNotNull()).select(
        *_PAGE_COLUMNS, "member_no", "bad_stamp", "reason"
    )


def get_page_attempts(parsed_df: DataFrame) -> DataFrame:
    """Collapse parsed rows to one row per fetch attempt, matching the output of ``decode`` without ``members``."""
    first_rows_df = parsed_df.where(isnull("member_no") | (col("member_no") == 1))
    page_reason = when(isnull("member_no"), col("reason"))
    return first_rows_df.select(
        *_PAGE_COLUMNS, "last_page", page_reason.alias("reason")
    )


def read_valid_members(pages_df: DataFrame, reports: Reports) -> DataFrame:
    """Parse pages once, write the rejected pages and members to a report, and return the valid members."""
    parsed_df = stage(parse_pages(pages_df), "pages")
    reports.write(rejected_pages=rejected(parsed_df))
    return accepted(parsed_df)


def manifest(decoded_df: DataFrame) -> DataFrame:
    """Return one row per expected page of each request, with its attempt count and whether it landed."""
    pages_df = explode_range(
        get_expected_page_ranges(decoded_df),
        "page_no",
        "first_page",
        "first_page + n_pages - 1",
        spread=True,
    )
    return pages_df.select(
        *REQUEST_COLUMNS, "page_no", "last_page", "n_attempts", "landed"
    )


def missing_pages(decoded_df: DataFrame) -> DataFrame:
    """Return the page ranges that have not landed, each with a reason."""
    reason = when(col("n_attempts") == 0, "never fetched").otherwise(
        "every attempt failed"
    )
    return (
        get_expected_page_ranges(decoded_df)
        .where(~col("landed"))
        .drop("landed")
        .withColumn("reason", reason)
    )


def get_expected_page_ranges(decoded_df: DataFrame) -> DataFrame:
    """Return the expected pages of each request as ranges of ``n_pages`` starting at ``first_page``.

    Each attempted page is its own range, and each gap between attempted pages is a single range. The cost
    therefore scales with the landed data rather than with the page count a response reports. That count
    comes from the latest valid first page and defaults to 1.
    """
    is_valid = isnull("reason")
    attempts_df = decoded_df.groupBy(
        *REQUEST_COLUMNS, col("page_no").cast("long").alias("tried")
    ).agg(
        count("*").alias("tries"),
        bool_or(is_valid).alias("good"),
        max_by(
            "last_page", when(is_valid & (col("page_no") == 1), col("page_id"))
        ).alias("announced"),
    )
    request_window = Window.partitionBy(*REQUEST_COLUMNS)
    adjacent_pages_df = attempts_df.select(
        "*",
        coalesce(F.max("announced").over(request_window), lit(1)).alias("last_page"),
        lag("tried").over(request_window.orderBy("tried")).alias("before"),
        lead("tried").over(request_window.orderBy("tried")).alias("after"),
    )

    def build_range_expr(
        start: str, end: str, n_attempts: str = "0L", landed: str = "false"
    ) -> str:
        first_page = f"greatest({start}, 1)"
        n_pages = f"least({end}, last_page) - {first_page} + 1"
        return struct_expr(
            first_page=first_page, n_pages=n_pages, n_attempts=n_attempts, landed=landed
        )

    range_exprs = (
        build_range_expr("before + 1", "tried - 1"),
        build_range_expr("tried", "tried", "tries", "good"),
        build_range_expr("tried + 1", "IF(after IS NULL, last_page, 0)"),
    )
    return adjacent_pages_df.selectExpr(
        *REQUEST_COLUMNS, "last_page", f"inline(array({', '.join(range_exprs)}))"
    ).where("n_pages > 0")


def summarize_utc_offsets(decoded_df: DataFrame) -> DataFrame:
    """Return the timestamp count and range, in wall-clock time and UTC, per series, source and UTC offset."""
    timestamps_df = decoded_df.select(
        "item_id", "source_name", explode_outer("members.validfrom").alias("stamp")
    )
    timestamps_df = timestamps_df.withColumns(
        {
            "wall": parse_feed_timestamp("stamp"),
            "offset_minutes": parse_utc_offset_minutes("stamp"),
        }
    )
    summary_df = timestamps_df.groupBy("item_id", "source_name", "offset_minutes").agg(
        count(when(col("offset_minutes").isNotNull(), col("wall"))).alias("n_members"),
        F.min("wall").alias("first_wall"),
        F.max("wall").alias("last_wall"),
    )
    return summary_df.where(col("n_members") > 0).withColumns(
        {
            f"{bound}_utc": timestamp_add(
                "MINUTE", -col("offset_minutes"), f"{bound}_wall"
            )
            for bound in ("first", "last")
        }
    )


def _build_content_struct(
    is_well_formed: Column, members: Column, last_link: Column
) -> Column:
    return when(
        is_well_formed, struct(members.alias("members"), last_link.alias("last_link"))
    )


def _extract_typed_content() -> Column:
    elements = col("typed")[_SENTINEL_FIELD]
    page = get(elements, 0)
    is_well_formed = isnull("typed.damaged") & (get(elements, 1)[_SENTINEL_FIELD] == 1)
    return _build_content_struct(
        is_well_formed, page["hydra:member"], page["hydra:view"]["hydra:last"]
    )


def _extract_variant_content() -> Column:
    page = try_variant_get("untyped", f"$.{_SENTINEL_FIELD}[0]", "variant")
    return _build_content_struct(
        try_variant_get("untyped", f"$.{_SENTINEL_FIELD}[1].{_SENTINEL_FIELD}", "int")
        == 1,
        try_variant_get(page, _MEMBERS_PATH, _MEMBERS_SCHEMA),
        try_variant_get(page, _LAST_LINK_PATH, "string"),
    )
