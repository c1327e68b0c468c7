"""Streaming jobs that read only the sessions feed and keep all state in Spark's state store."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from marginlens.operators import cleaning
from marginlens.sources import filesystem, schemas
from marginlens.sources.partitioned import ChangeLog
from marginlens.sources.schemas import COUNT, TEXT, TIME
from marginlens.streaming.job import StreamingJob


class CleanSessions(StreamingJob):
    """Deduplicates each session to its first record and counts deliveries, in any batch order."""

    feeds = ("web_sessions",)

    @cached_property
    def sessions(self) -> ChangeLog:
        session_columns = {"session_id": TEXT, "line_no": COUNT, **schemas.SESSIONS}
        columns = {**session_columns, "delivery_count": COUNT}
        return ChangeLog(
            self.spark, f"{self.output_dir}/sessions", columns, ["session_id"]
        )

    def updates(self) -> DataFrame:
        return cleaning.clean_sessions(self.stream("web_sessions"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.record(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.current()


class FirstSessions(StreamingJob):
    """Tracks each user's earliest session, acquisition channel and session count.

    Reads the output of its own upstream `CleanSessions`. Each session is counted once, using
    its values from the first batch it appears in. Those match its first record as long as batches
    arrive in ascending `line_no` order. Session timestamps may be out of order.
    """

    feeds = ("web_sessions",)
    needs_export_order = True

    @cached_property
    def cleaner(self) -> CleanSessions:
        clean_dir = f"{self.output_dir}/clean"
        return CleanSessions(
            self.spark, self.landing_dir, clean_dir, self.max_batch_bytes
        )

    @cached_property
    def users(self) -> ChangeLog:
        columns = {
            "user_id": TEXT,
            "first_ts": TIME,
            "first_session_id": TEXT,
            "first_channel": TEXT,
            "first_campaign_id": TEXT,
            "session_count": COUNT,
        }
        return ChangeLog(self.spark, f"{self.output_dir}/users", columns, ["user_id"])

    def start(self, interval: str | None = None) -> StreamingQuery:
        filesystem.make_folder(self.spark, self.cleaner.sessions.path)
        upstream = self.cleaner.start(interval)
        if not interval:
            upstream.awaitTermination()
        return super().start(interval)

    def updates(self) -> DataFrame:
        changelog = self.cleaner.sessions
        first = F.min(
            struct("session_ts", "line_no", "session_id", "channel", "campaign_id")
        )
        return (
            self.files(changelog.path, changelog.columns)
            .select(
                "session_id",
                "line_no",
                "user_id",
                "session_ts",
                "channel",
                "campaign_id",
            )
            .dropDuplicates(["session_id"])
            .dropna(subset="session_ts")
            .groupBy("user_id")
            .agg(first.alias("first"), count("*").alias("session_count"))
            .selectExpr(
                "user_id",
                "first.session_ts AS first_ts",
                "first.session_id AS first_session_id",
                "first.channel AS first_channel",
                "first.campaign_id AS first_campaign_id",
                "session_count",
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.users.record(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.users.current()
