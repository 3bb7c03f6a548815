"""Temporal longest-prefix join.

Each input row carries a dialled number, a plan and an instant.  A tariff applies
when it belongs to the plan, is valid at the instant, and one of its destination's
codes is a prefix of the number.  The longest such code wins; ties go to the latest
``rate_date``, then the highest tariff row id.

Two physical strategies, chosen by the size of the tariff deck:

``lookup`` (deck proven small)
    The deck is keyed by ``(plan, code)`` with the tariff versions of that key
    collected into an array sorted by ``rate_date`` then row id, both descending.
    Each code length that occurs is then one broadcast hash lookup on
    ``(plan, substring(number, 1, k))``; the first version valid at the instant is
    picked by ``filter`` over the small array, and the longest length that found one
    wins via ``coalesce``.  No shuffle of the input at all: the big side streams
    through map-side hash probes, so a hot gateway or a popular short
    code cannot skew anything.

``shuffle`` (deck too big to broadcast)
    The nested codes of a plan are flattened into disjoint ranges of numbers, each with
    all versions that apply in it, best first.  Ranges and input rows are sorted together by
    ``(plan, number)``, and each row takes the last range that begins at or before its number: one
    search, however many code lengths there are.  Rows move once.  The sort is cut into slices of
    even size, also within a plan or a number that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.intervals import valid_at
from tallyspark.operators.sizing import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, row_bytes
from tallyspark.session import cut_lineage

# Fields of one tariff version, in the order that sorts versions best-first when
# the array is sorted descending: latest rate_date, then highest row id.
VERSION_FIELDS = (
    "rate_date",
    "rate_row_id",
    "stop_date",
    "price",
    "dest_id",
    "country_code",
    "code",
    "time_id",
)


def tariff_deck(rates: DataFrame, dest_code: DataFrame, distinct_codes: bool = True,
                keep_empty_codes: bool = False) -> DataFrame:
    """Flat deck: one row per (tariff row, code row of its destination).

    ``distinct_codes`` drops exact repeats of ``(dest_id, code)``; without it every
    code row counts, repeats included.  NULL codes never match; empty codes are kept
    only with ``keep_empty_codes`` (an empty code is a prefix of every number).
    """
    codes = dest_code.filter(F.col("code").isNotNull())
    if not keep_empty_codes:
        codes = codes.filter(F.length("code") > 0)
    if distinct_codes:
        codes = codes.dropDuplicates(["dest_id", "code", "country_code"])
    r = rates.select(
        F.col("rate_id").alias("plan"),
        F.col("id").alias("rate_row_id"),
        F.col("code_id").alias("dest_id"),
        "price",
        "rate_date",
        "stop_date",
        "time_id",
    )
    return r.join(codes, "dest_id").select(
        "plan", "code", F.length("code").alias("code_len"), *[c for c in VERSION_FIELDS if c != "code"]
    )


def keyed_deck(deck: DataFrame) -> DataFrame:
    """One row per ``(plan, code)`` with its versions sorted best-first."""
    return deck.groupBy("plan", "code").agg(
        F.first("code_len").alias("code_len"),
        F.sort_array(F.collect_list(F.struct(*VERSION_FIELDS)), asc=False).alias("versions"),
    )


def code_lengths(deck: DataFrame) -> list[int]:
    """The code lengths that occur in the deck, longest first: the lookups a row needs."""
    return sorted((r[0] for r in deck.select("code_len").distinct().collect()), reverse=True)


def _version_valid(ts: Column, bounds: str):
    return lambda v: valid_at(v["rate_date"], v["stop_date"], ts, bounds)


def _lookup_joins(rows: DataFrame, keyed: DataFrame, number_col: str, plan_col: str,
                  lengths: list[int], tag: str, small: bool = True) -> tuple[DataFrame, list[str]]:
    """Left-join the deck, broadcast if ``small``, once per prefix length; returns the version columns.

    Every lookup uses the same, unfiltered build side, so Spark broadcasts the deck once
    and reuses that exchange for all lengths.  A number shorter than ``k`` has a NULL
    key for length ``k`` and finds nothing there.
    """
    out = rows
    names = []
    side = keyed.select(
        F.col("plan").alias("_deck_plan"), F.col("code").alias("_deck_code"), F.col("versions").alias("_deck_versions")
    )
    side = F.broadcast(side) if small else side
    number = F.col(number_col)
    for k in lengths:
        vname = f"_{tag}_v{k}"
        a = f"_{tag}_d{k}"
        key = F.when(F.length(number) >= k, F.substring(number, 1, k)) if k > 0 else F.when(number.isNotNull(), F.lit(""))
        cond = (F.col(plan_col) == F.col(f"{a}._deck_plan")) & (key == F.col(f"{a}._deck_code"))
        before = out.columns
        out = out.join(side.alias(a), cond, "left").select(*before, F.col(f"{a}._deck_versions").alias(vname))
        names.append(vname)
    return out, names


def longest_prefix_join(
    rows: DataFrame,
    deck: DataFrame,
    number_col: str,
    plan_col: str,
    ts_col: str,
    max_len: int,
    bounds: str,
    how: str = "inner",
    out_col: str = "tariff",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach the best tariff to every row as struct ``out_col`` (fields ``VERSION_FIELDS``).

    ``how="inner"`` drops rows without a tariff, ``how="left"`` keeps them with NULL.
    Only codes of 1 to ``max_len`` characters are considered.  Input rows are never
    merged: repeated rows are rated separately.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    deck = deck.filter((F.col("code_len") >= 1) & (F.col("code_len") <= max_len))
    keyed = keyed_deck(deck)
    n_keys, n_bytes, lengths = keyed.agg(F.count(F.lit(1)), F.sum(row_bytes(keyed)), F.collect_set("code_len")).first()
    small = n_keys <= max_broadcast_rows and (n_bytes or 0) <= DEFAULT_BROADCAST_BYTES
    if strategy == "auto":  # a stream cannot be sorted; with a large deck its lookups are shuffle joins
        strategy = "lookup" if small or rows.isStreaming else "shuffle"
    if strategy == "lookup":
        found = _lookup_best(rows, keyed, number_col, plan_col, ts_col, sorted(lengths, reverse=True), bounds, out_col, small)
    elif strategy == "shuffle":
        found = _range_best(rows, deck, number_col, plan_col, ts_col, bounds, out_col)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return found.filter(F.col(out_col).isNotNull()) if how == "inner" else found


def _lookup_best(rows, keyed, number_col, plan_col, ts_col, lengths, bounds, out_col, small):
    if not lengths:
        return rows.withColumn(out_col, F.lit(None).cast(keyed.schema["versions"].dataType.elementType))
    joined, vcols = _lookup_joins(rows, keyed, number_col, plan_col, lengths, out_col, small)
    valid = _version_valid(F.col(ts_col), bounds)
    return joined.withColumn(out_col, F.coalesce(*[F.get(F.filter(F.col(v), valid), 0) for v in vcols])).drop(*vcols)


def flat_ranges(deck: DataFrame) -> DataFrame:
    """``plan, low, versions``: from ``low`` to the next one, numbers begin with the same codes of the plan.

    ``versions`` are the tariffs of all these codes, longest code first, then as in ``keyed_deck``; none where no code applies.  Numbers
    and codes are compared as text.
    """
    # A code applies from itself up to the text after its last continuation: "38" up to "39", "39" up to "3:".
    after = F.concat(F.expr("left(code, length(code) - 1)"), F.char(F.ascii(F.expr("right(code, 1)")) + 1))
    codes = deck.select("plan", "code").distinct()
    lows = codes.select("plan", F.col("code").alias("low")).union(codes.select("plan", after)).distinct()
    prefixes = lows.select("plan", "low", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("low")), lambda k: F.substring(F.col("low"), F.lit(1), k))).alias("code"))
    found = prefixes.join(deck, ["plan", "code"], "left").groupBy("plan", "low").agg(F.sort_array(F.collect_list(
        F.when(F.col("code_len").isNotNull(), F.struct("code_len", *VERSION_FIELDS))), asc=False).alias("versions"))
    return found.select("plan", "low", F.transform(
        "versions", lambda v: F.struct(*[v[f].alias(f) for f in VERSION_FIELDS])).alias("versions"))


def _range_best(rows, deck, number_col, plan_col, ts_col, bounds, out_col):
    ranges = flat_ranges(deck)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    asked = rows.select(F.col(plan_col).cast("long").alias("plan"), F.col(number_col).alias("low"), row.alias("row"))
    asked = asked.select("plan", "low", F.lit(None).cast(ranges.schema["versions"].dataType).alias("versions"), F.xxhash64("row").alias("tie"), "row")
    begins = ranges.select("plan", "low", "versions", F.lit(None).cast("long").alias("tie"), F.lit(None).cast(asked.schema["row"].dataType).alias("row"))
    order = [F.col(c).asc_nulls_first() for c in ("low", "tie")]  # a range comes before the numbers equal to its beginning
    both = begins.union(asked).repartitionByRange(F.col("plan").asc_nulls_first(), *order).withColumn("slice", F.spark_partition_id())
    both = cut_lineage(both)  # both uses must see the same slices

    # A range that began in an earlier slice of the plan: at most one for each slice.
    ends = both.groupBy("plan", "slice").agg(F.max_by("versions", F.when(F.col("versions").isNotNull(), F.col("low"))).alias("versions"))
    earlier = Window.partitionBy("plan").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    open_ranges = ends.select(F.col("plan").alias("_plan"), F.col("slice").alias("_slice"), F.last("versions", ignorenulls=True).over(earlier).alias("_open"))
    within = Window.partitionBy("plan", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("versions", F.last("versions", ignorenulls=True).over(within)).where("row is not null")
    placed = placed.join(F.broadcast(open_ranges.where("_open is not null")), (F.col("plan") == F.col("_plan")) & (F.col("slice") == F.col("_slice")), "left")
    found = placed.select("row.*", F.coalesce("versions", "_open").alias("_versions"))
    return found.withColumn(out_col, F.get(F.filter("_versions", _version_valid(F.col(ts_col), bounds)), 0)).drop("_versions")


def prefix_matches(
    rows: DataFrame,
    deck: DataFrame,
    number_col: str,
    plan_col: str,
    ts_col: str,
    bounds: str,
    out_col: str = "matches",
    max_len: int | None = None,
) -> DataFrame:
    """Attach every valid tariff version whose code prefixes the number, any length.

    Each code length that occurs in the deck (up to ``max_len``, if given) is
    probed as one broadcast lookup; ``out_col`` is an array of version structs,
    empty when nothing matches.  Requires a deck proven small; the caller checks it.
    """
    if max_len is not None:
        deck = deck.filter(F.col("code_len") <= max_len)
    keyed = keyed_deck(deck)
    vtype = keyed.schema["versions"].dataType
    joined, vcols = _lookup_joins(rows, keyed, number_col, plan_col, code_lengths(deck), out_col)
    if not vcols:
        return joined.withColumn(out_col, F.array().cast(vtype))
    valid = _version_valid(F.col(ts_col), bounds)
    parts = [F.filter(F.coalesce(F.col(v), F.array().cast(vtype)), valid) for v in vcols]
    return joined.withColumn(out_col, F.flatten(F.array(*parts))).drop(*vcols)
