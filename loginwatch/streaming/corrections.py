"""A streaming detector that corrects earlier verdicts when a late login changes them.

The plain detector judges logins as they arrive.  This one keeps to the order of
the login times, as batch jobs do: a login that comes late takes its place in
time, and verdicts of later logins that it changes are written again as
corrections, so wrong alerts can be withdrawn and missed ones sent.

A user's logins are read once in judging order.  What passes from one to the
next is the last accepted login time *by arrival*: a short list that tells which
time held from which arrival on.  Its first entry is the state before the
micro-batch, its last the state now, and those between are what each new login
met when it arrived.  Times older than the session length all mean "no session", so the list
never outgrows one user's logins of ten minutes.

The verdicts and corrections written so far are the only state beside the seen
message offsets.  A micro-batch reads from them, for the users it brings, the
logins from shortly before the earliest new one on.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loginwatch import ALERT_NONE, DEFAULT_TTL_S
from loginwatch.functions.rules import KIND_BOTH, KIND_EITHER, KIND_NEITHER, login_kind, verdict
from loginwatch.operators.decode import MESSAGE_KEY
from loginwatch.operators.enrich import add_facts
from loginwatch.operators.reports import verdict_record
from loginwatch.operators.verdicts import MESSAGE_ORDER, VERDICT_COLUMNS, apply_rule
from loginwatch.sources.materialize import Workspace
from loginwatch.streaming.detector import SEEN_SCHEMA, Lookup, add_seen, choose_lookup, look_up_messages, quarantined
from loginwatch.streaming.state import CarriedTable, batches_before, write_batch

# The judging function is shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a correction needs of the login it corrects.
_FACTS = "home_ok boolean, known boolean, city string, state string, country string"
_LOGIN = "topic_partition int, topic_offset bigint, request_id string, user_id string, ts_s bigint, ip string, device string, is_last boolean"
VERDICT_SCHEMA = f"{_LOGIN}, active boolean, alert string, current_location array<string>, message string, appended_at timestamp, {_FACTS}"
CORRECTION_SCHEMA = f"{_LOGIN}, active boolean, alert string, current_location array<string>, message string, former_alert string"

# Earlier than any arrival.
_STORED = ()


class AcceptedByArrival:
    """The time of a user's last accepted login, for every state of the data from the stored one to the newest."""

    def __init__(self, ttl_s: int):
        self._ttl_s, self._since, self._last, self._tidy_at = ttl_s, [_STORED], [None], 64

    def _live(self, last: int | None, ts_s: int) -> bool:
        return last is not None and last > ts_s - self._ttl_s

    def judge(self, ts_s: int, kind: int, arrival: tuple) -> tuple[bool, bool]:
        """Whether the next login in judging order meets a live session: when it arrived, and now."""
        at = bisect_right(self._since, arrival) - 1
        found = self._live(self._last[at], ts_s), self._live(self._last[-1], ts_s)
        if kind == KIND_NEITHER:
            return found
        if self._since[at] != arrival:
            at += 1
            self._since.insert(at, arrival)
            self._last.insert(at, self._last[at - 1])
        if kind == KIND_BOTH:
            del self._since[at + 1:], self._last[at + 1:]
            self._last[at] = ts_s
        else:
            self._last[at:] = [last if self._live(last, ts_s) else ts_s for last in self._last[at:]]
        if len(self._last) > self._tidy_at:
            self._tidy(ts_s)
        return found

    def _tidy(self, ts_s: int) -> None:
        """Forget times that no later login can find live, and join equal neighbours."""
        since, kept = [], []
        for start, last in zip(self._since, self._last):
            last = last if self._live(last, ts_s) else None
            if not kept or kept[-1] != last:
                since.append(start)
                kept.append(last)
        self._since, self._last, self._tidy_at = since, kept, 2 * len(kept) + 64


def _judge_by_arrival(ttl_s: int):
    """Task function over logins sorted by user and judging order."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, accepted = None, None
        for batch in batches:
            found = []
            columns = (batch[c].to_pylist() for c in ("user_id", "ts_s", "_kind", "_arrived_us", *MESSAGE_KEY))
            for own, ts_s, kind, arrived, *key in zip(*columns):
                if own != user:
                    user, accepted = own, AcceptedByArrival(ttl_s)
                found.append(accepted.judge(ts_s, kind, _STORED if arrived is None else (arrived, *key)))
            for name, values in zip(("active_at_first", "active"), zip(*found) if found else ((), ())):
                batch = batch.append_column(name, pa.array(values, pa.bool_()))
            yield batch
    return judge


def rejudge(new: DataFrame, verdicts: DataFrame, corrections: DataFrame, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """New logins, and the stored ones that they may affect, judged in the order of their times.

    ``new`` holds resolved logins with their facts; ``verdicts`` and
    ``corrections`` are what was written so far.  ``active_at_first`` is what a
    new login met when it arrived, and what a stored one met until now;
    ``active`` is what holds from now on; ``is_new`` tells the two apart.
    """
    first = new.groupBy("user_id").agg(F.min("ts_s").alias("_first_s"))
    reach = F.coalesce(F.try_subtract(F.col("_first_s"), F.lit(ttl_s)), F.lit(-(2**63)))
    # The earliest new login of all reaches the scan of the stored files as a plain filter.
    earliest = new.agg(F.min("ts_s")).first()[0]
    earliest = -(2**63) if earliest is None else max(earliest - ttl_s, -(2**63))
    recent = verdicts.where(F.col("ts_s") >= earliest).join(first, "user_id").where(F.col("ts_s") >= reach)
    newest = corrections.where(F.col("ts_s") >= earliest).groupBy(*MESSAGE_KEY).agg(F.max_by("alert", "batch_id").alias("_corrected"))
    recent = recent.join(newest, MESSAGE_KEY, "left")
    # Before a user's earliest new login nothing changes: there only the acceptance counts.
    settled = F.col("ts_s") < F.col("_first_s")
    accepted = F.coalesce("_corrected", "alert") == ALERT_NONE
    kind = login_kind(F.col("home_ok"), F.col("known"))
    stored_kind = F.when(settled, F.when(accepted, F.lit(KIND_BOTH)).otherwise(F.lit(KIND_NEITHER))).otherwise(kind)

    columns = [*[c for c in VERDICT_COLUMNS if c not in ("active", "alert", "current_location")], "appended_at", "home_ok", "known", "city", "state", "country"]
    arrived = F.coalesce(F.unix_micros("appended_at"), F.lit(-(2**63)))
    rows = new.select(*columns, kind.alias("_kind"), arrived.alias("_arrived_us"), F.lit(False).alias("_settled")).unionByName(
        recent.select(*columns, stored_kind.alias("_kind"), F.lit(None).cast("bigint").alias("_arrived_us"), settled.alias("_settled")))
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "ts_s", *MESSAGE_ORDER)
    schema = T.StructType([*rows.schema.fields, *[T.StructField(c, T.BooleanType()) for c in ("active_at_first", "active")]])
    judged = ordered.mapInArrow(_judge_by_arrival(ttl_s), schema)
    return judged.where(~F.col("_settled")).withColumn("is_new", F.col("_arrived_us").isNotNull()).drop("_kind", "_settled", "_arrived_us")


def first_verdicts(judged: DataFrame) -> DataFrame:
    """The verdict of every new login as it was when the login arrived."""
    rows = apply_rule(judged.where("is_new").withColumn("active", F.col("active_at_first")))
    return rows.select(*VERDICT_COLUMNS, verdict_record(rows).alias("message"), "appended_at", "home_ok", "known", "city", "state", "country")


def changed_verdicts(judged: DataFrame) -> DataFrame:
    """The new verdict of every login whose verdict is no longer the one written before."""
    rows = apply_rule(judged.withColumn("former_alert", verdict(F.col("active_at_first"), F.col("home_ok"), F.col("known"))))
    return rows.where("alert <> former_alert").select(*VERDICT_COLUMNS, verdict_record(rows).alias("message"), "former_alert")


def start_correcting_detector(
    messages: DataFrame,
    profiles: Lookup,
    geo: Lookup,
    *,
    verdicts_path: str,
    corrections_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    ttl_s: int = DEFAULT_TTL_S,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the detector; it resumes from ``checkpoint_path`` and neither loses nor repeats records.

    Every judged login gets one record under ``verdicts_path``, with the verdict
    it had on arrival.  A record under ``corrections_path`` replaces an earlier
    verdict; a login has at most one for each micro-batch.  Messages, profiles and locations are
    as for :func:`loginwatch.streaming.detector.start_detector`; a login keeps
    the facts of its first judgement.
    """
    spark = messages.sparkSession
    chosen = choose_lookup(profiles)
    seen = CarriedTable(spark, f"{checkpoint_path}/seen", SEEN_SCHEMA)

    def detect(batch: DataFrame, batch_id: int) -> None:
        with Workspace(spark, "correcting-detector") as work:
            decoded, looked = look_up_messages(work, batch, seen.before(batch_id), chosen(work), geo)
            write_batch(quarantined(looked), quarantine_path, batch_id)
            judged = work.write(rejudge(
                work.write(add_facts(looked.where("reason is null"))),
                batches_before(spark, verdicts_path, VERDICT_SCHEMA, batch_id),
                batches_before(spark, corrections_path, CORRECTION_SCHEMA, batch_id), ttl_s=ttl_s))
            # Sorted by time, so that later micro-batches skip most of the stored files.
            write_batch(first_verdicts(judged).repartitionByRange("ts_s").sortWithinPartitions("ts_s"), verdicts_path, batch_id)
            write_batch(changed_verdicts(judged), corrections_path, batch_id)
            seen.write(add_seen(seen.before(batch_id), decoded), batch_id)

    writer = messages.writeStream.foreachBatch(detect).option("checkpointLocation", f"{checkpoint_path}/stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def corrected_verdicts(spark: SparkSession, verdicts_path: str, corrections_path: str) -> DataFrame:
    """Every judged login with ``first_alert``, the verdict on arrival, and ``alert``, the one that holds now."""
    verdicts = batches_before(spark, verdicts_path, VERDICT_SCHEMA)
    corrections = batches_before(spark, corrections_path, CORRECTION_SCHEMA)
    newest = corrections.groupBy(*MESSAGE_KEY).agg(F.max_by("alert", "batch_id").alias("corrected"))
    return verdicts.join(newest, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY, "request_id", "user_id", "ts_s", F.col("alert").alias("first_alert"), F.coalesce("corrected", "alert").alias("alert"))
