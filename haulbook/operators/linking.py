"""Numbering loads and linking fuel and expense rows to them by trip text.

The sheets link a child row to its load by text, ``<load date> to <dropoff>``.
Matching is exact (case, spaces and code points count). Two loads can share a
key; the later one in sheet order receives every child of that key, while both
loads are still published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.parse import date_value
from haulbook.functions.text import trip_key
from haulbook.operators.cleaning import EXPENSE_COLUMNS, FUEL_COLUMNS, LOAD_COLUMNS, with_flags
from haulbook.operators.ids import dense_ids

EMPTY_PROBLEMS = "cast(array() as array<struct<column_name:string,rule:string>>)"
# The day and the place that a trip text names.
DAY_AND_PLACE = r"(?s)^([0-9/-]+) to (.+)\z"
# Longest dropoff of a valid load.
MAX_PLACE_LENGTH = 255


def valid_loads(checked_loads: DataFrame) -> DataFrame:
    """Loads that break no rule: ``src_row``, the typed load columns and their trip key ``trip``."""
    valid = with_flags(checked_loads).where(F.col("valid"))
    return valid.select("src_row", *LOAD_COLUMNS, trip_key("load_date", "dropoff_location").alias("trip"))


def number_loads(loads: DataFrame) -> DataFrame:
    """Valid loads with ``load_id``: 1..N in sheet order."""
    return dense_ids(loads, "src_row", "load_id")


def assign_load_ids(numbered_loads: DataFrame) -> DataFrame:
    """``src_row`` and ``load_id`` of every valid load."""
    return numbered_loads.select("src_row", "load_id")


def trip_key_map(numbered_loads: DataFrame) -> DataFrame:
    """One row per trip key: the load that receives its children, and how many hold it.

    The load with the largest ``src_row`` wins. ``n_loads >= 2`` marks a
    collision. The aggregate is partial per task, so a key shared by many loads
    costs no more than any other.
    """
    return numbered_loads.groupBy("trip").agg(
        F.max_by("load_id", "src_row").alias("load_id"),
        F.count(F.lit(1)).alias("n_loads"),
    )


def link_children(checked_children: DataFrame, key_map: DataFrame) -> DataFrame:
    """Checked child rows with ``load_id`` of their trip, NULL when it matches no load.

    Adds ``parse_ok`` and ``valid``. A NULL trip never matches. One trip text
    can carry a large share of all receipts; adaptive execution splits the
    partition it falls into, since each key has one row on the other side.
    """
    return with_flags(checked_children.join(key_map.select("trip", "load_id"), "trip", "left"))


def matched_rows(linked: DataFrame, columns: list[str]) -> DataFrame:
    """Valid child rows that found their load, with ``src_row`` and no new id.

    Reports that only sum or list child rows use these: ``src_row`` orders
    them exactly as the published id does, and no numbering pass is needed.
    """
    return linked.where(F.col("valid") & F.col("load_id").isNotNull()).select("src_row", "load_id", *columns)


def resolve_fuel_stops(fuel_rows: DataFrame) -> DataFrame:
    """The published ``fuel_stops`` table: matched fuel rows with dense ``fuel_id``."""
    return dense_ids(fuel_rows, "src_row", "fuel_id").select("fuel_id", "load_id", *FUEL_COLUMNS)


def resolve_expenses(expense_rows: DataFrame) -> DataFrame:
    """The published ``expenses`` table: matched receipts with dense ``expense_id``."""
    return dense_ids(expense_rows, "src_row", "expense_id").select("expense_id", "load_id", *EXPENSE_COLUMNS)


def loads_table(numbered_loads: DataFrame) -> DataFrame:
    """The published ``loads`` table."""
    return numbered_loads.select("load_id", *LOAD_COLUMNS)


def orphan_rows(linked_fuel: DataFrame, linked_expenses: DataFrame) -> DataFrame:
    """Readable child rows whose trip matches no load: skipped by ingest, never a violation."""

    def pick(linked: DataFrame, table: str) -> DataFrame:
        return linked.where(F.col("parse_ok") & F.col("load_id").isNull()).select(
            F.lit(table).alias("table_name"), "src_row", "trip"
        )

    return pick(linked_fuel, "fuel_stops").unionByName(pick(linked_expenses, "expenses"))


def suggest_trip_links(linked_fuel: DataFrame, linked_expenses: DataFrame, loads: DataFrame, max_days: int = 1) -> DataFrame:
    """For every skipped child row, the load it most likely belongs to and the cost its trip lacks.

    A trip text that names a day and a place suggests a load that went to this
    place (spaces at the ends and case aside) at most ``max_days`` before or
    after that day. The nearest day wins, then the largest ``load_id``.
    ``load_id`` and ``days_off`` (load date minus named day) are NULL where the
    text can't be read or no load fits.

    Each distinct text is looked up once, by equality on place and each day in
    reach, so a text on many receipts costs one row.
    """

    def skipped(linked: DataFrame, table: str, cost: str) -> DataFrame:
        return linked.where(F.col("parse_ok") & F.col("load_id").isNull()).select(
            F.lit(table).alias("table_name"), "src_row", "trip", F.col(cost).alias("cost")
        )

    rows = skipped(linked_fuel, "fuel_stops", "total_cost").unionByName(skipped(linked_expenses, "expenses", "amount"))
    text = F.trim("trip")
    named = rows.select("trip").distinct().select(
        "trip",
        date_value(F.regexp_extract(text, DAY_AND_PLACE, 1)).alias("day"),
        _place(F.regexp_extract(text, DAY_AND_PLACE, 2)).alias("place"),
    )
    reach = named.where("day is not null").select(
        "trip", "place", "day", F.explode(F.array(*[F.date_add("day", n) for n in range(-max_days, max_days + 1)])).alias("load_date")
    )
    last = loads.groupBy(_place(F.col("dropoff_location")).alias("place"), "load_date").agg(F.max("load_id").alias("load_id"))
    days_off = F.date_diff("load_date", "day")
    best = reach.join(last, ["place", "load_date"]).groupBy("trip").agg(
        F.min_by(F.struct("load_id", days_off.alias("days_off")), F.struct(F.abs(days_off), -F.col("load_id"))).alias("best")
    )
    return rows.join(best, "trip", "left").select("table_name", "src_row", "trip", "best.load_id", "best.days_off", "cost")


def _place(c: Column) -> Column:
    return F.lower(F.trim(c))


def mended_trips(orphans: DataFrame, loads: DataFrame) -> DataFrame:
    """Skipped rows whose trip text has a slip that leaves only one load it can mean.

    ``loads`` are the valid loads with ``load_id`` and ``trip``. A text has to
    name a real day and a place. It means the last load of that day to this
    place, spaces at the ends and case aside. Where no load at all went to this
    place, one letter may be missing, added or wrong, unless loads of that day
    went to several such places. Returns the rows of ``orphans`` that could be
    mended, with ``mended_trip`` and ``load_id``.
    """
    found = mended_texts(orphans.select("trip").distinct(), loads)
    return orphans.join(found, "trip").select("table_name", "src_row", "trip", "load.mended_trip", "load.load_id")


def mended_texts(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """The ``load`` (``load_id`` and ``mended_trip``) that each of some distinct ``trip`` texts can only mean; see ``mended_trips``."""
    text = F.trim("trip")
    named = trips.select(
        "trip",
        date_value(F.regexp_extract(text, DAY_AND_PLACE, 1)).alias("load_date"),
        _place(F.regexp_extract(text, DAY_AND_PLACE, 2)).alias("place"),
    ).where("load_date is not null")
    last = loads.where(F.col("dropoff_location").isNotNull()).groupBy(_place(F.col("dropoff_location")).alias("place"), "load_date").agg(
        F.max(F.struct("load_id", F.col("trip").alias("mended_trip"))).alias("load")
    )
    exact = named.join(last, ["place", "load_date"]).select("trip", "load")
    places = last.select("place").distinct()
    unknown = named.join(places, "place", "left_anti")
    alike = similar_places(unknown.select("place").distinct(), places)
    near = (
        unknown.join(alike, "place")
        .join(last.withColumnRenamed("place", "known_place"), ["known_place", "load_date"])
        .groupBy("trip")
        .agg(F.max("load").alias("load"), F.count(F.lit(1)).alias("places"))
        .where("places = 1")
        .select("trip", "load")
    )
    return exact.unionByName(near)


def similar_places(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``place``, ``known_place`` that differ by one letter missing, added or wrong.

    Two such names share a form with at most one letter left out, so they meet
    in a join on these forms. Names too long for any load's place are left out.
    """

    def forms(places: DataFrame, name: str) -> DataFrame:
        cut = "transform(sequence(0, length(place)), i -> if(i = 0, place, concat(left(place, i - 1), substr(place, i + 1))))"
        return places.select(F.col("place").alias(name), F.explode(F.array_distinct(F.expr(cut))).alias("form"))

    short = typed.where(F.length("place") <= MAX_PLACE_LENGTH + 1)
    met = forms(short, "place").join(forms(known, "known_place"), "form").select("place", "known_place").distinct()
    return met.where(F.levenshtein("place", "known_place") == 1)


def constraint_violations(checked_loads: DataFrame, linked_fuel: DataFrame, linked_expenses: DataFrame) -> DataFrame:
    """Every broken parsing or table rule, by sheet row and column.

    Loads report every problem. Child rows report parse problems always and
    other rules only when their trip matches a load (orphans are skipped, not
    rejected).
    """
    loads = checked_loads.select(
        F.lit("loads").alias("table_name"),
        "src_row",
        F.explode(F.concat("parse_problems", "rule_problems")).alias("p"),
    )

    def children(linked: DataFrame, table: str) -> DataFrame:
        rules = F.when(F.col("load_id").isNotNull(), F.col("rule_problems")).otherwise(F.expr(EMPTY_PROBLEMS))
        return linked.select(
            F.lit(table).alias("table_name"), "src_row", F.explode(F.concat("parse_problems", rules)).alias("p")
        )

    return (
        loads.unionByName(children(linked_fuel, "fuel_stops"))
        .unionByName(children(linked_expenses, "expenses"))
        .select("table_name", "src_row", F.col("p.column_name").alias("column_name"), F.col("p.rule").alias("rule"))
    )


def row_status(checked_loads: DataFrame, linked_fuel: DataFrame, linked_expenses: DataFrame) -> DataFrame:
    """What ingest does with each non-blank sheet row.

    Columns ``table_name``, ``src_row`` and ``status``: ``published``,
    ``orphan`` or ``violating``. Every non-blank row gets exactly one status.
    """
    loads = with_flags(checked_loads).select(
        F.lit("loads").alias("table_name"),
        "src_row",
        F.when(F.col("valid"), F.lit("published")).otherwise(F.lit("violating")).alias("status"),
    )

    def children(linked: DataFrame, table: str) -> DataFrame:
        matched = F.col("load_id").isNotNull()
        status = (
            F.when(matched & F.col("valid"), F.lit("published"))
            .when(~matched & F.col("parse_ok"), F.lit("orphan"))
            .otherwise(F.lit("violating"))
        )
        return linked.select(F.lit(table).alias("table_name"), "src_row", status.alias("status"))

    return loads.unionByName(children(linked_fuel, "fuel_stops")).unionByName(children(linked_expenses, "expenses"))
