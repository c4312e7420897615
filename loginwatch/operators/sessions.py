"""The session engine: exact ten-minute sessions that only accepted logins refresh.

The verdict of a login depends on whether its user has a live session, and
the session is refreshed only by accepted logins, whose acceptance in turn
depends on the session.  That recurrence defeats ``lag()`` and
``session_window``.  The logins of a user who has at most ``hot_rows`` of them are
sorted and replayed by one task.  A shared account can carry a large share of all
rows; it is judged without ever sending all its logins to a single task.

The logins of such a user are cut into time slices: a day by default, and a day with
more than ``hot_rows`` logins into pieces of about ``hot_rows`` each, by their
actual counts, so a burst of minutes is cut as well.  Logins of one second stay
together; of a second with more than ``hot_rows`` logins only the two that can change
the session pass through the engine, and the others follow from them by a join.
The only state that crosses a slice boundary is L, the time of the last
accepted login.  Inside a slice that starts at S, L matters only until the
first acceptance, and only through the comparison L > ts - ttl_s; any
L <= S - ttl_s behaves like no session.  Because times are whole seconds, a
slice is summarised exactly by its exit state for "no live session" and for
each of the ttl_s - 1 possible values S - ttl_s + 1 .. S - 1, stored as a
short list of break points.  That makes three distributed passes:

1. ``summarise``: per (user, slice), the slice's transfer function.
2. ``compose``: per user, walk the slice summaries in time order to get the
   state entering each slice.  Its size is bounded by the time span, not by
   the number of logins.
3. ``judge``: per (user, slice), replay the slice from its entering state and
   emit ``active`` and ``accepted`` for every login.

The logins are written once after the lookups, so decoding and joins
run once; the summary and the judging pass each shuffle that copy by (user,
slice) and read it, sorted within partitions, in Arrow batches rather than with
one call per group.  The summary holds one batch plus one slice in memory; judging
holds one batch, of which it reads only the columns that decide a verdict.

Long slices are summarised by jumping, not by stepping: after an
accepted login at time t the next acceptance is the earlier of the next
home-and-known login and the first one-of-two login at or after t + ttl_s,
both found by binary search over the sorted slice.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginwatch import DEFAULT_TTL_S
from loginwatch.functions.rules import KIND_BOTH, KIND_EITHER
from loginwatch.sources.materialize import materialize

# The mapInPandas functions below are shipped to executors by value, so
# workers need pandas and numpy but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_S = 86_400
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("_user", T.StringType()),
    T.StructField("_slice", T.LongType()),
    T.StructField("_init", T.LongType()),
    T.StructField("far_exit", T.LongType()),
    T.StructField("far_open", T.LongType()),
    T.StructField("init_exit", T.LongType()),
    T.StructField("init_open", T.LongType()),
    T.StructField("bp_enter", T.ArrayType(T.LongType())),
    T.StructField("bp_exit", T.ArrayType(T.LongType())),
    T.StructField("bp_open", T.ArrayType(T.LongType())),
])

_ENTER_SCHEMA = T.StructType([
    T.StructField("_user", T.StringType()),
    T.StructField("_slice", T.LongType()),
    T.StructField("_enter", T.LongType()),
    T.StructField("_enter_open", T.LongType()),
])


class _Slice:
    """One user's logins in one slice, sorted in judging order."""

    def __init__(self, ts: np.ndarray, kind: np.ndarray, ttl_s: int):
        self.ts = ts
        self.n = len(ts)
        self.ttl = ttl_s
        self.both_pos = np.flatnonzero(kind == KIND_BOTH)
        self.either_pos = np.flatnonzero(kind == KIND_EITHER)
        self.either_ts = ts[self.either_pos]
        # pos -> (time of the slice's last acceptance, last opener after pos)
        self._memo: dict[int, tuple] = {}

    def _first_either_from(self, threshold: int) -> int:
        if threshold > MAX_LONG:
            return self.n
        k = np.searchsorted(self.either_ts, threshold, side="left")
        return int(self.either_pos[k]) if k < len(self.either_pos) else self.n

    def _next_both_after(self, pos: int) -> int:
        k = np.searchsorted(self.both_pos, pos, side="right")
        return int(self.both_pos[k]) if k < len(self.both_pos) else self.n

    def first_accept(self, enter) -> int:
        """Position of the first accepted login for an entering state (None: no session)."""
        both = int(self.both_pos[0]) if len(self.both_pos) else self.n
        if enter is None:
            either = int(self.either_pos[0]) if len(self.either_pos) else self.n
        else:
            either = self._first_either_from(enter + self.ttl)
        return min(both, either)

    def next_accept(self, pos: int) -> int:
        """Next accepted position after an acceptance at ``pos``."""
        return min(self._next_both_after(pos), self._first_either_from(int(self.ts[pos]) + self.ttl))

    def chain_from(self, pos: int) -> tuple:
        """(last acceptance time, last session opener after ``pos``) once ``pos`` is accepted."""
        path = []
        while pos not in self._memo:
            path.append(pos)
            nxt = self.next_accept(pos)
            if nxt >= self.n:
                self._memo[pos] = (int(self.ts[pos]), None)
                path.pop()
                break
            pos = nxt
        for p in reversed(path):
            nxt = self.next_accept(p)
            exit_s, after = self._memo[nxt]
            opens = int(self.ts[p]) <= int(self.ts[nxt]) - self.ttl
            self._memo[p] = (exit_s, after if after is not None else (int(self.ts[nxt]) if opens else None))
        return self._memo[pos] if not path else self._memo[path[0]]

    def exit_for(self, enter) -> tuple:
        """(state leaving the slice, last opener in it) for an entering state; Nones when nothing is accepted."""
        first = self.first_accept(enter)
        if first >= self.n:
            return None, None
        exit_s, after = self.chain_from(first)
        if after is None:
            live = enter is not None and enter > int(self.ts[first]) - self.ttl
            after = None if live else int(self.ts[first])
        return exit_s, after


def _optional_long(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and np.isnan(value):
        return None
    # Beside nulls pandas holds integers as floats, which round the greatest ones up.
    return min(int(value), MAX_LONG)


def _complete_groups(batches, keys: list[str]):
    """Regroup sorted Arrow batches into frames that end on a key boundary."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf.iloc[-1]
        same = np.ones(len(pdf), dtype=bool)
        for k in keys:
            col = pdf[k]
            same &= (col == last[k]).to_numpy(dtype=bool, na_value=False)
        tail = int(np.flatnonzero(~same)[-1]) + 1 if (~same).any() else 0
        if tail:
            yield pdf.iloc[:tail].reset_index(drop=True)
        carry = pdf.iloc[tail:].reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry


def _group_bounds(users: list, slices: list) -> list[tuple[int, int]]:
    bounds, lo = [], 0
    for i in range(1, len(users) + 1):
        if i == len(users) or users[i] != users[lo] or slices[i] != slices[lo]:
            bounds.append((lo, i))
            lo = i
    return bounds


def _scan_exit(ts: list, kind: list, lo: int, hi: int, enter, ttl_s: int) -> tuple:
    """Sequential replay of ts[lo:hi] from ``enter``: (last accepted time, last opener), or Nones."""
    state, accepted_any, opener = enter, False, None
    for i in range(lo, hi):
        t = ts[i]
        active = state is not None and state > t - ttl_s
        k = kind[i]
        if k == KIND_BOTH or (k == KIND_EITHER and not active):
            if not active:
                opener = t
            state, accepted_any = t, True
    return (state, opener) if accepted_any else (None, None)


# Slices longer than this are summarised by binary-search jumps instead of replays.
_SMALL_SLICE = 256


def _summarise_slice(ts: list, kind: list, lo: int, hi: int, start: int, init, ttl_s: int):
    if hi - lo > _SMALL_SLICE:
        sl = _Slice(np.asarray(ts[lo:hi], dtype=np.int64), np.asarray(kind[lo:hi], dtype=np.int64), ttl_s)
        exit_for = sl.exit_for
    else:
        def exit_for(enter):
            return _scan_exit(ts, kind, lo, hi, enter, ttl_s)
    far = exit_for(None)
    init_out = exit_for(init) if init is not None else (None, None)
    # Entering states S - ttl + 1 .. S - 1 can still be live in the slice; the
    # outcome changes only where L + ttl passes the time of a one-of-two login,
    # and the opener also where it passes the first home-and-known login (which
    # opens a session only when none is live).
    bp_enter, bp_exit, bp_open = [], [], []
    first_enter, last_enter = max(start - ttl_s + 1, MIN_LONG), start - 1
    if first_enter <= last_enter:
        cands = {first_enter}
        first_both_seen = False
        for i in range(lo, hi):
            k = kind[i]
            if k == KIND_EITHER or (k == KIND_BOTH and not first_both_seen):
                first_both_seen = first_both_seen or k == KIND_BOTH
                e = ts[i] - ttl_s + 1
                if first_enter < e <= last_enter:
                    cands.add(e)
        prev = object()
        for e in sorted(cands):
            out = exit_for(e)
            if out != prev:
                bp_enter.append(e)
                bp_exit.append(out[0])
                bp_open.append(out[1])
                prev = out
    return far, init_out, bp_enter, bp_exit, bp_open


_SUMMARY_LONGS = ("_init", "far_exit", "far_open", "init_exit", "init_open")


def _summarise_fn(ttl_s: int):
    def summarise(batches):
        for pdf in _complete_groups(batches, ["_user", "_slice"]):
            users = pdf["_user"].tolist()
            slices = pdf["_slice"].tolist()
            ts = pdf["_ts"].tolist()
            kind = pdf["_kind"].tolist()
            inits = pdf["_init"].tolist()
            rows = {f.name: [] for f in _SUMMARY_SCHEMA.fields}
            for lo, hi in _group_bounds(users, slices):
                init = _optional_long(inits[lo])
                far, init_out, bpe, bpx, bpo = _summarise_slice(ts, kind, lo, hi, int(slices[lo]), init, ttl_s)
                rows["_user"].append(users[lo])
                rows["_slice"].append(int(slices[lo]))
                rows["_init"].append(init)
                rows["far_exit"].append(far[0])
                rows["far_open"].append(far[1])
                rows["init_exit"].append(init_out[0])
                rows["init_open"].append(init_out[1])
                rows["bp_enter"].append(bpe)
                rows["bp_exit"].append(bpx)
                rows["bp_open"].append(bpo)
            out = pd.DataFrame(rows)
            for c in _SUMMARY_LONGS:
                out[c] = pd.array(rows[c], dtype="Int64")
            yield out
    return summarise


def _compose_fn(ttl_s: int):
    def compose(batches):
        for pdf in _complete_groups(batches, ["_user"]):
            users = pdf["_user"].tolist()
            starts = pdf["_slice"].tolist()
            inits = pdf["_init"].tolist()
            cols = {c: pdf[c].tolist() for c in ("far_exit", "far_open", "init_exit", "init_open")}
            bp_enters = pdf["bp_enter"].tolist()
            bp_exits = pdf["bp_exit"].tolist()
            bp_opens = pdf["bp_open"].tolist()
            enters, enter_opens = [], []
            state, opener, carrying_init, prev_user = None, None, False, object()
            for i, start in enumerate(starts):
                if users[i] != prev_user:
                    prev_user = users[i]
                    state, opener = _optional_long(inits[i]), None
                    carrying_init = state is not None
                enters.append(state)
                enter_opens.append(opener)
                if carrying_init:
                    out, out_open = _optional_long(cols["init_exit"][i]), _optional_long(cols["init_open"][i])
                elif state is None or state <= int(start) - ttl_s:
                    out, out_open = _optional_long(cols["far_exit"][i]), _optional_long(cols["far_open"][i])
                else:
                    j = bisect_right(list(bp_enters[i]), state) - 1
                    out, out_open = _optional_long(bp_exits[i][j]), _optional_long(bp_opens[i][j])
                if out is not None:
                    state, carrying_init = out, False
                    if out_open is not None:
                        opener = out_open
            yield pd.DataFrame({
                "_user": users,
                "_slice": pd.array(starts, dtype="int64"),
                "_enter": pd.array(enters, dtype="Int64"),
                "_enter_open": pd.array(enter_opens, dtype="Int64"),
            })
    return compose


def _judge_fn(ttl_s: int, keep: list[str]):
    """Task function over logins sorted by user, slice and judging order; only the session passes from batch to batch."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state, last_open = None, None, None
        for batch in batches:
            active, accepted, opener = [], [], []
            columns = (batch[c].to_pylist() for c in ("_user", "_slice", "_ts", "_kind", "_enter", "_enter_open"))
            for user, piece, t, kind, enter, enter_open in zip(*columns):
                if (user, piece) != place:
                    place, state, last_open = (user, piece), enter, enter_open
                act = state is not None and state > t - ttl_s
                acc = kind == KIND_BOTH or (kind == KIND_EITHER and not act)
                if acc:
                    if not act:
                        last_open = t
                    state = t
                active.append(act)
                accepted.append(acc)
                # A login outside any session (not active, not accepted) has no opener.
                opener.append(last_open if act or acc else None)
            yield batch.select(keep).append_column("active", pa.array(active, pa.bool_())) \
                .append_column("accepted", pa.array(accepted, pa.bool_())).append_column("session_start_s", pa.array(opener, pa.int64()))
    return judge


def _replay(logins: DataFrame, keep: list[str], order: list[str], ttl_s: int) -> DataFrame:
    """Judge every (user, slice) from its entering state ``_enter`` and ``_enter_open``."""
    schema = T.StructType([
        *[logins.schema[c] for c in keep],
        T.StructField("active", T.BooleanType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("session_start_s", T.LongType()),
    ])
    work = logins.select(*dict.fromkeys([*keep, "_user", "_slice", "_ts", "_kind", "_enter", "_enter_open"]))
    ordered = work.repartition("_user", "_slice").sortWithinPartitions("_user", "_slice", "_ts", *order)
    return ordered.mapInArrow(_judge_fn(ttl_s, keep), schema)


def _deciding_logins(held: DataFrame, place: Column) -> DataFrame:
    """Per busy second, the logins that decide it: the first that can be accepted (or else the first), and the first home-and-known one.

    Once a login of a second is accepted, the session is live for the rest of it.
    """
    kind = F.coalesce("_kind", F.lit(0))
    first = F.min(F.struct((kind < KIND_EITHER).alias("refused"), place.alias("place")))
    return held.groupBy("_user", "_ts").agg(first.alias("first"), F.min(F.when(kind == KIND_BOTH, place)).alias("both")).select(
        "_user", "_ts", F.col("first.place").alias("_place"), F.col("first.place._row").alias("_first"), F.col("both._row").alias("_both"))


def _follow(held: DataFrame, place: Column, deciding: DataFrame, judged: DataFrame) -> DataFrame:
    """Results of all logins of busy seconds, from that of each second's first deciding login."""
    known = deciding.join(judged.select(
        F.col("_row").alias("_first"), F.col("active").alias("_active"), F.col("accepted").alias("_accepted"),
        F.col("session_start_s").alias("_start")), "_first")
    later = place > F.col("_place")
    active = F.col("_active") | (later & F.col("_accepted"))
    accepted = F.when(F.col("_row") == F.col("_first"), F.col("_accepted")) \
        .otherwise(later & (F.coalesce("_kind", F.lit(0)) == KIND_BOTH))
    return held.join(known, ["_user", "_ts"]).withColumn("active", active).withColumn("accepted", accepted) \
        .withColumn("session_start_s", F.when(F.col("active") | F.col("accepted"), F.col("_start")))


def judge_sessions(
    logins: DataFrame,
    *,
    user: str,
    ts: str,
    kind: str,
    order: list[str],
    ttl_s: int = DEFAULT_TTL_S,
    initial: DataFrame | None = None,
    slice_s: int = DAY_S,
    hot_rows: int = 200_000,
) -> DataFrame:
    """Add ``active``, ``accepted`` and ``session_start_s`` to every login.

    ``logins`` holds one row per login with the user key, the event time in
    epoch seconds, the login kind (see :mod:`loginwatch.functions.rules`) and
    the tie-break columns ``order`` (ascending, nulls first) that complete
    the judging order after the time.  ``initial`` optionally gives a saved
    session time per user as (user, saved_s).

    ``session_start_s`` is the time of the login that opened the session the
    row belongs to (an accepted login judged without a live session), or null
    for a login outside any session or inside a session that began before the
    data (carried in by ``initial``).  Sessions are thus rebuilt by a plain
    aggregation on (user, session_start_s), with no per-user window.
    ``ttl_s`` is at least 1.
    """
    # The logins are counted before they are judged: compute them once.
    df = materialize(logins).withColumn("_user", F.col(user)).withColumn("_ts", F.col(ts).cast("long")) \
        .withColumn("_kind", F.col(kind).cast("long"))
    init = None
    if initial is not None:
        init = initial.select(F.col(initial.columns[0]).alias("_user"), F.col(initial.columns[1]).cast("long").alias("_init"))
    large = materialize(df.groupBy("_user").count().where(F.col("count") > hot_rows).select("_user"))
    any_large = not large.isEmpty()

    rest = _with_saved(df.join(large, "_user", "left_anti") if any_large else df, init)
    judged = _replay(rest.select("*", F.lit(0).cast("long").alias("_slice"), F.col("_init").alias("_enter"),
                                 F.lit(None).cast("long").alias("_enter_open")), logins.columns, order, ttl_s)
    if not any_large:
        return judged
    sliced = _judge_in_slices(df.join(large, "_user", "left_semi"), logins.columns, order, ttl_s, init, slice_s, hot_rows)
    return judged.union(sliced.select(judged.columns))


def _with_saved(logins: DataFrame, init: DataFrame | None) -> DataFrame:
    """Add each user's saved session time ``_init``."""
    return logins.withColumn("_init", F.lit(None).cast("long")) if init is None else logins.join(init, "_user", "left")


def _judge_in_slices(df: DataFrame, columns: list[str], order: list[str], ttl_s: int, init: DataFrame | None,
                     slice_s: int, hot_rows: int) -> DataFrame:
    """Results for users whose logins are spread over tasks by time (see module docstring)."""
    in_cols = columns
    # The first slice of all starts with the smallest bigint.
    df = df.withColumn("_day", F.coalesce(F.try_subtract("_ts", F.pmod("_ts", F.lit(slice_s))), F.lit(MIN_LONG)))

    # Days holding more than hot_rows logins of one user are cut where the count
    # reaches the next multiple of hot_rows, between two seconds.
    hot = df.groupBy("_user", "_day").count().where(F.col("count") > hot_rows).select("_user", "_day")
    seconds = df.join(hot, ["_user", "_day"], "left_semi").groupBy("_user", "_day", "_ts").count()
    earlier = Window.partitionBy("_user", "_day").orderBy("_ts").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.floor(F.coalesce(F.sum("count").over(earlier), F.lit(0)) / F.lit(hot_rows))
    start = F.min("_ts").over(Window.partitionBy("_user", "_day", "_piece"))
    cuts = materialize(seconds.withColumn("_piece", piece).select("_user", "_ts", "count", start.alias("_cut")))

    busy = cuts.where(F.col("count") > hot_rows).select("_user", "_ts")
    any_busy = not busy.isEmpty()
    if any_busy:
        held = materialize(df.join(busy, ["_user", "_ts"], "left_semi").withColumn("_row", F.monotonically_increasing_id()))
        place = F.struct(*order, "_row")
        deciding = materialize(_deciding_logins(held, place))
        rows = deciding.select(F.explode(F.array_distinct(F.array("_first", "_both"))).alias("_row"))
        df = df.join(busy, ["_user", "_ts"], "left_anti").unionByName(held.join(rows, "_row", "left_semi"), allowMissingColumns=True)
        in_cols = [*in_cols, "_row"]

    df = df.join(cuts.drop("count"), ["_user", "_ts"], "left").withColumn("_slice", F.coalesce("_cut", "_day"))
    df = _with_saved(df, init)

    # How logins of one second are ordered changes nothing in the state after it.
    summaries = df.select("_user", "_slice", "_ts", "_kind", "_init").repartition("_user", "_slice") \
        .sortWithinPartitions("_user", "_slice", "_ts").mapInPandas(_summarise_fn(ttl_s), _SUMMARY_SCHEMA)
    enters = summaries.repartition("_user").sortWithinPartitions("_user", "_slice") \
        .mapInPandas(_compose_fn(ttl_s), _ENTER_SCHEMA)
    judged = _replay(df.join(enters, ["_user", "_slice"]), in_cols, order, ttl_s)
    if not any_busy:
        return judged
    judged = materialize(judged)
    result = [*columns, "active", "accepted", "session_start_s"]
    followed = _follow(held, place, deciding, judged.where(F.col("_row").isNotNull()))
    return judged.where(F.col("_row").isNull()).select(result).union(followed.select(result))
