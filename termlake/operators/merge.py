"""Upsert change batches into a table: the latest whole row per key wins.

Ranking of the candidate rows of one key, best first:

1. the greatest ``meta_ts``, where a null time counts as later than any time;
2. a change row beats a snapshot (base) row;
3. among changes the later batch (name order), among base rows the later export file;
4. the larger line number within that batch or file.

Exact repeats of a row tie on every field, so they are one candidate. A delete is a row
like any other and is kept; users who want live rows drop winners whose action is ``D``.
The winner replaces the whole row, nulls included.

The ranking is a ``row_number() == 1`` window, which Spark plans as a per-partition top-1
before the shuffle and a final top-1 after it, so a hot key sends at most one row per map
task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.columns import ACTION, BATCH, EXPORT_FILE, KEY, LANDING_COLUMNS, LINE, TS, q
from termlake.operators.ordered import large_groups, previous_value, running_sum, with_position

SOURCE = "_source"
_ORDER_TAG = "_order_tag"
_ORDER_LINE = "_order_line"
_RANK = "_rank"


def key_columns(df: DataFrame, keys: Sequence[str] | None = None, key_match: str = "prefix") -> list[str]:
    """The key columns: given ``keys``, or found by name.

    ``key_match="prefix"`` takes ``key_id`` and columns named ``key.*`` or ``key_*``;
    ``"substring"`` takes every column whose name contains ``key`` (case-sensitive), as the
    original job did.
    """
    if keys:
        return list(keys)
    if key_match == "prefix":
        found = [c for c in df.columns if c == KEY or c.startswith("key.") or c.startswith("key_")]
    elif key_match == "substring":
        found = [c for c in df.columns if "key" in c]
    else:
        raise ValueError("key_match must be 'prefix' or 'substring'")
    if not found:
        raise ValueError("no key column found")
    return found


def union_changes(base: DataFrame, changes: DataFrame, source: str | None = SOURCE) -> DataFrame:
    """Stack base and change rows by column name; columns of one side are null on the other.

    With ``source`` set, a column of that name holds 0 for base rows and 1 for changes.
    """
    if source:
        base = base.withColumn(source, F.lit(0))
        changes = changes.withColumn(source, F.lit(1))
    cols = [c for c in base.columns if c != source] + [
        c for c in changes.columns if c not in base.columns and c != source
    ]
    if source:
        cols.append(source)
    common = {n: t for n, t in base.dtypes}
    for n, t in changes.dtypes:
        if n in common and common[n] != t:
            changes = changes.withColumn(n, q(n).cast(common[n]))
    return base.unionByName(changes, allowMissingColumns=True).select(*[q(c) for c in cols])


def rank_order(ts: str = TS, tiebreak: Sequence[Column] = ()) -> list[Column]:
    """Window ordering that puts the winning row first."""
    return [q(ts).desc_nulls_first(), *tiebreak]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    ts: str = TS,
    tiebreak: Sequence[Column] = (),
    key_match: str = "prefix",
) -> DataFrame:
    """The whole best row per key: greatest ``ts`` (null latest), then ``tiebreak`` order.

    ``tiebreak`` columns are sort expressions that put the preferred row first, such as
    ``F.col("batch").desc()``. Null keys are equal to each other and form one group.
    """
    keys = key_columns(df, keys, key_match)
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*rank_order(ts, tiebreak))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _arrival_tiebreak(df: DataFrame) -> list[Column]:
    order = []
    if SOURCE in df.columns:
        order.append(F.col(SOURCE).desc())
    if _ORDER_TAG in df.columns:
        order.append(F.col(_ORDER_TAG).desc_nulls_last())
    if _ORDER_LINE in df.columns:
        order.append(F.col(_ORDER_LINE).desc_nulls_last())
    return order


def with_arrival(df: DataFrame, is_change: bool) -> DataFrame:
    """Add the arrival tie-break of a landed table: change or not, batch or file, line.

    A row that carries a batch name counts as a change even on the base side, so a
    current table that kept its landing columns merges again exactly like the feed it
    came from.
    """
    batch = q(BATCH) if BATCH in df.columns else F.lit(None).cast("string")
    export = q(EXPORT_FILE) if EXPORT_FILE in df.columns else F.lit(None).cast("string")
    line = q(LINE) if LINE in df.columns else F.lit(None)
    source = F.lit(1) if is_change else F.when(batch.isNotNull(), 1).otherwise(0)
    return df.withColumns(
        {
            SOURCE: source,
            _ORDER_TAG: F.coalesce(batch, export).cast("string"),
            _ORDER_LINE: line.cast("bigint"),
        }
    )


def merge_ranked(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] | None = None,
    key_match: str = "prefix",
    tiebreak: Sequence[Column] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Union base and changes and keep the winner per key, with landing columns kept.

    With ``together``, some of the keys, the rows are shuffled by these alone, so that later
    windows over them need no shuffle of their own.
    """
    u = union_changes(with_arrival(base, False), with_arrival(changes, True), source=None)
    if together:
        u = u.repartition(*[q(c) for c in together])
    order = list(tiebreak) + _arrival_tiebreak(u)
    keys = key_columns(u.drop(SOURCE, _ORDER_TAG, _ORDER_LINE), keys, key_match)
    return latest_per_key(u, keys, TS, order)


def merge_changes(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] | None = None,
    key_match: str = "prefix",
    skip_empty: bool = True,
    keep_landing: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into ``base``: one row per key, the winner whole.

    Both inputs are typed tables. Landing columns (``batch``, ``export_file``, ``line``)
    order ties and are dropped from the result unless ``keep_landing``. An empty change
    batch returns ``base`` untouched: its duplicate keys stay and no action column appears.
    """
    if skip_empty and changes.isEmpty():
        return base if keep_landing else base.drop(*LANDING_COLUMNS)
    merged = merge_ranked(base, changes, keys, key_match)
    drop = [SOURCE, _ORDER_TAG, _ORDER_LINE]
    if not keep_landing:
        drop += list(LANDING_COLUMNS)
    return merged.drop(*drop)


def merge_counts(base: DataFrame, changes: DataFrame, result: DataFrame) -> DataFrame:
    """Row and column counts of each merge stage: base, changes, union and result.

    Landing columns are not counted as columns.
    """

    def width(df: DataFrame) -> int:
        return len([c for c in df.columns if c not in LANDING_COLUMNS])

    union_width = len(
        [c for c in union_changes(base, changes, source=None).columns if c not in LANDING_COLUMNS]
    )
    counts = (
        base.agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("base").alias("stage"), "n", F.lit(width(base)).alias("columns"))
        .unionByName(
            changes.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("changes").alias("stage"), "n", F.lit(width(changes)).alias("columns")
            )
        )
        .unionByName(
            result.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("result").alias("stage"), "n", F.lit(width(result)).alias("columns")
            )
        )
    )
    total = counts.where(F.col("stage").isin("base", "changes")).agg(F.sum("n").alias("n")).select(
        F.lit("union").alias("stage"), "n", F.lit(union_width).alias("columns")
    )
    return counts.unionByName(total).select(
        "stage", F.col("n").cast("bigint").alias("rows"), F.col("columns").cast("int").alias("columns")
    )


def sort_by_key(df: DataFrame, keys: Sequence[str] | None = None, position: str | None = None) -> DataFrame:
    """Rows in the order of a merged export: keys, then ``meta_ts``, ascending, nulls last.

    With ``position`` set, a 1-based place in that order is added (a global sort plus a
    distributed row index, so no single task holds the table).
    """
    keys = key_columns(df, keys)
    order = [q(k).asc_nulls_last() for k in keys] + [q(TS).asc_nulls_last()]
    if not position:
        return df.orderBy(*order)
    return with_position(df, order, position)


def live_rows(merged: DataFrame) -> DataFrame:
    """Merged rows whose winner is not a delete; a null action counts as live."""
    return merged.where(~F.coalesce(q(ACTION) == "D", F.lit(False)))


def deleted_rows(merged: DataFrame) -> DataFrame:
    """Merged rows whose winner is a delete."""
    return merged.where(q(ACTION) == "D")


def state_diff(before: DataFrame, after: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Records whose winning row differs between two merged states (nulls equal).

    ``change`` is ``inserted`` (absent or deleted before, live after), ``deleted`` (live
    before, a delete after) or ``updated``; ``ts1``/``ts2`` are the winners' change times.
    Both states have one row per key, so the full join is one-to-one.
    """
    keys = key_columns(before, keys)
    values = [c for c in before.columns if c not in keys]
    a = before.select(*[q(k) for k in keys], F.struct(*[q(c) for c in values]).alias("_a"))
    b = after.select(*[q(k) for k in keys], F.struct(*[q(c) for c in values]).alias("_b"))
    j = a.join(b, keys, "full")
    dead_a = F.coalesce(F.col("_a")[ACTION] == "D", F.lit(False))
    dead_b = F.coalesce(F.col("_b")[ACTION] == "D", F.lit(False))
    live_a = F.col("_a").isNotNull() & ~dead_a
    live_b = F.col("_b").isNotNull() & ~dead_b
    change = (
        F.when(~live_a & live_b, F.lit("inserted"))
        .when(live_a & F.col("_b").isNotNull() & dead_b, F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )
    return j.where(~F.col("_a").eqNullSafe(F.col("_b"))).select(
        *[q(k) for k in keys],
        change.alias("change"),
        F.col("_a")[TS].alias("ts1"),
        F.col("_b")[TS].alias("ts2"),
    )


def merge_into(current: DataFrame, changes: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``changes`` into a ``current`` table whose keys are already unique.

    Only the keys the changes touch are re-ranked. Spark broadcasts the changed keys where
    they are few, and every other row then passes through without a shuffle. Landing columns
    are kept, so merging the same rows again changes nothing.
    """
    keys = key_columns(changes, keys)
    changed = changes.select(*[q(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    match = reduce(and_, [q(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    touched = current.join(changed, match, "left_semi")
    untouched = current.join(changed, match, "left_anti")
    merged = merge_changes(touched, changes, keys, skip_empty=False, keep_landing=True)
    cols = list(current.columns) + [c for c in merged.columns if c not in current.columns]
    return untouched.unionByName(merged, allowMissingColumns=True).select(*[q(c) for c in cols])


def merge_bucketed(base: DataFrame, changes: DataFrame, buckets: int, key: str = KEY) -> DataFrame:
    """Upsert ``changes`` into ``base``, whose rows lie in ``buckets`` buckets by hash of ``key``.

    Both keep their landing columns, which tell changes from snapshot rows. The changes alone
    are shuffled, each record's winner once, into the partitions that the base's buckets make.
    The result lies in the same partitions. A base that lacks a column of the changes is
    shuffled too, as Spark knows the buckets of a plain scan only.
    """
    gained = {c: F.lit(None).cast(t) for c, t in changes.dtypes if c not in base.columns}
    base = base.withColumns(gained) if gained else base
    lacking = {c: F.lit(None).cast(t) for c, t in base.dtypes if c not in changes.columns}
    changes = changes.withColumns(lacking).select(*[q(c).cast(t).alias(c) for c, t in base.dtypes])
    # Snapshot rows have no batch, so they come last. Plain columns keep the base a plain scan.
    order = [q(c).desc_nulls_last() for c in (BATCH, EXPORT_FILE, LINE)]
    latest = latest_per_key(changes, [key], TS, order).repartition(buckets, q(key))
    return latest_per_key(base.union(latest), [key], TS, order)


def history(base: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """Every version of each record: ``version`` from 1, ``valid_from``, ``valid_to`` (null for
    the newest) and the row's own values.

    Rows with the same key and change time are one version, the one that would win a merge;
    rows without a change time are left out. All rows of a record are shuffled to one task,
    once, but records too large for that are spread over many.
    """
    changes = changes.withColumn(key, q(key).cast(base.schema[key].dataType))
    large = large_groups(base.select(q(key)).union(changes.select(q(key))), [key])
    if large is None:
        return _versions(base, changes, key, spread=False)
    others = _versions(base.where(~large), changes.where(~large), key, spread=False)
    return others.union(_versions(base.where(large), changes.where(large), key, spread=True))


def _versions(base: DataFrame, changes: DataFrame, key: str, spread: bool) -> DataFrame:
    together = [] if spread else [key]
    rows = merge_ranked(base.where(q(TS).isNotNull()), changes.where(q(TS).isNotNull()), [key, TS], together=together)
    rows = rows.drop(SOURCE, _ORDER_TAG, _ORDER_LINE, *LANDING_COLUMNS)
    values = [c for c in rows.columns if c not in (key, TS)]
    rows = rows.select(q(key), q(TS).alias("valid_from"), F.lit(1).alias("_one"), *[q(c) for c in values])
    counted = running_sum(rows, [key], ["valid_from"], "_one", "version", spread=spread)
    spans = previous_value(counted, [key], ["valid_from"], "valid_from", "valid_to", spread=spread, backwards=True)
    return spans.select(q(key), F.col("version").cast("bigint").alias("version"), "valid_from", "valid_to", *[q(c) for c in values])


def _winner_struct(df: DataFrame, record: Sequence[str]) -> Column:
    """A struct whose maximum over a key's rows is that key's merge winner (the record is
    its last field). Rows tying on every rank field are copies of one landed line."""
    return F.struct(
        q(TS).isNull().alias("_null_ts"),
        F.coalesce(q(TS), F.lit(0).cast("timestamp")).alias("_ts"),
        F.col(SOURCE).alias("_src"),
        F.col(_ORDER_TAG).alias("_tag"),
        F.col(_ORDER_LINE).alias("_line"),
        F.struct(*[q(c) for c in record]).alias("_row"),
    )


def overlooked(base: DataFrame, changes: DataFrame, read: str) -> DataFrame:
    """Records for which the merge of all ``changes`` has another row than the merge of those
    whose flag ``read`` is true.

    Returns the key, ``held_ts`` (null if the record is missing without them), ``latest_ts``,
    ``latest_action`` and where the better row landed, ``batch`` and ``line``.
    """
    u = union_changes(with_arrival(base.withColumn(read, F.lit(True)), False), with_arrival(changes, True), source=None)
    record = [c for c in u.columns if c not in (SOURCE, _ORDER_TAG, _ORDER_LINE, read, *LANDING_COLUMNS)]
    best, keys = _winner_struct(u, record), key_columns(changes)
    both = u.groupBy(*[q(k) for k in keys]).agg(F.max(F.when(q(read), best)).alias("_a"), F.max(best).alias("_b"))
    held, latest = F.col("_a._row"), F.col("_b._row")
    return both.where(~held.eqNullSafe(latest)).select(
        *[q(k) for k in keys], held[TS].alias("held_ts"), latest[TS].alias("latest_ts"), latest[ACTION].alias("latest_action"),
        F.col("_b._tag").alias(BATCH), F.col("_b._line").alias(LINE),
    )


def diff_between(
    base: DataFrame,
    changes: DataFrame,
    arrival: Column,
    t1: Column,
    t2: Column,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """What changed between the merged states at ``t1`` and ``t2``, in one aggregation.

    The state at ``t`` is ``base`` merged with the change rows whose ``arrival`` is at or
    before ``t``. Each key's winners at both moments are maxima of one rank struct, so the
    rows shuffle once, combined map-side, and a hot key never gathers in one task. Output
    as :func:`state_diff`: ``change`` and the winners' change times ``ts1``, ``ts2``.
    """
    u = union_changes(
        with_arrival(base, False).withColumn("_arrival", F.lit(None).cast("timestamp")),
        with_arrival(changes, True).withColumn("_arrival", arrival),
        source=None,
    )
    keys = key_columns(u.drop(SOURCE, _ORDER_TAG, _ORDER_LINE), keys)
    record = [c for c in u.columns if c not in (SOURCE, _ORDER_TAG, _ORDER_LINE, "_arrival", *LANDING_COLUMNS)]
    if ACTION not in record:
        u = u.withColumn(ACTION, F.lit(None).cast("string"))
        record.append(ACTION)
    best = _winner_struct(u, record)

    def winner_at(t: Column) -> Column:
        return F.max(F.when(F.col("_arrival").isNull() | (F.col("_arrival") <= t), best))

    states = u.groupBy(*[q(k) for k in keys]).agg(winner_at(t1).alias("_a"), winner_at(t2).alias("_b"))
    a, b = F.col("_a._row"), F.col("_b._row")
    dead_a = F.coalesce(a[ACTION] == "D", F.lit(False))
    dead_b = F.coalesce(b[ACTION] == "D", F.lit(False))
    live_a = a.isNotNull() & ~dead_a
    live_b = b.isNotNull() & ~dead_b
    change = (
        F.when(~live_a & live_b, F.lit("inserted"))
        .when(live_a & b.isNotNull() & dead_b, F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )
    return states.where(~a.eqNullSafe(b)).select(
        *[q(k) for k in keys], change.alias("change"), a[TS].alias("ts1"), b[TS].alias("ts2")
    )
