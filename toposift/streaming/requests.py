"""Streaming jobs for lookup requests. Late or duplicate requests are counted exactly once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toposift.functions.values import to_microseconds, utc_day
from toposift.operators.country_search import build_responses
from toposift.sources.store import Release, Store
from toposift.streaming.repeats import once_each
from toposift.streaming.runner import start_store_stream

ANSWERS_TABLE = "Country_Answers"
OUTCOMES_TABLE = "Daily_Outcomes"
SLOTS_TABLE = "Caller_Slots"
SESSIONS_TABLE = "Lookup_Sessions"

SESSION_GAP = timedelta(minutes=30)


def daily_outcomes(responses: DataFrame) -> DataFrame:
    return responses.groupBy("request_day", "status").agg(
        F.count("*").alias("requests"),
        F.count_distinct("caller_id").alias("callers"),
        F.count_distinct("country_code").alias("countries"),
    )


def keep_country_answers(
    requests: DataFrame,
    subdivisions: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the response to each country query and recompute outcomes for the affected days."""
    request_day = utc_day("requested_at").alias("request_day")
    deduplicated_df = once_each(
        requests.select("request_id", "caller_id", "query_text", request_day),
        "request_id",
    )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        responses = build_responses(subdivisions, batch_df, "request_day", "caller_id")
        release.append(ANSWERS_TABLE, responses)
        # Unlike a join, a date range filter lets the scan skip files from earlier batches.
        date_range = batch_df.agg(F.min("request_day"), F.max("request_day")).first()
        responses_in_range = release.read(ANSWERS_TABLE).filter(
            F.col("request_day").between(*date_range)
        )
        release.upsert(
            OUTCOMES_TABLE, daily_outcomes(responses_in_range), ["request_day"]
        )

    store = Store(requests.sparkSession, output)
    return start_store_stream(
        deduplicated_df, store, process_batch, interval, reread=True
    )


def aggregate_caller_slots(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each caller's requests into tumbling windows (slots) of length `gap`.

    All requests in a slot belong to the same session, so even the busiest caller is reduced to a
    few dozen rows per day.
    """
    caller_requests = requests.dropna(subset="caller_id").select(
        "request_id",
        "caller_id",
        "requested_at",
        (F.col("req_name") != "").alias("by_name"),
    )
    deduplicated_df = once_each(caller_requests, "request_id")
    slot = F.window("requested_at", f"{to_microseconds(gap)} microseconds")[
        "start"
    ].alias("slot")
    return deduplicated_df.groupBy("caller_id", slot).agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_if("by_name").alias("name_searches"),
    )


def merge_slots_into_sessions(
    slots: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each caller's slots into sessions, splitting only on inactivity longer than `gap`."""
    caller_window = Window.partitionBy("caller_id").orderBy("slot")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(caller_window)
    )
    return (
        slots.withColumn("starts_anew", idle_micros > to_microseconds(gap))
        .withColumn("session_no", F.count_if("starts_anew").over(caller_window))
        .groupBy("caller_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("name_searches").alias("name_searches"),
        )
        .drop("session_no")
    )


def keep_lookup_sessions(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each caller's sessions, including open ones. A late request may merge two sessions.

    Spark's session windows either require a watermark or rewrite all sessions in every batch, and
    they route a high-volume caller through a single task. The stream therefore keeps slots as its
    state, and each batch recomputes the sessions of the callers it contains.
    """

    def process_batch(release: Release, slots: DataFrame) -> None:
        release.upsert(SLOTS_TABLE, slots, ["caller_id", "slot"], bucket_by="caller_id")
        callers = slots.select("caller_id").distinct()
        caller_slots = release.read(SLOTS_TABLE, near=callers).join(
            callers, "caller_id", "left_semi"
        )
        release.upsert(
            SESSIONS_TABLE, merge_slots_into_sessions(caller_slots), ["caller_id"]
        )

    store = Store(requests.sparkSession, output)
    return start_store_stream(
        aggregate_caller_slots(requests), store, process_batch, interval, reread=True
    )
