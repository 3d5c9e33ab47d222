"""Streaming jobs over the live move feed, which must arrive in `received_at` order.

Only on-time messages are processed, and game validation is not applied. An on-time move can be
timestamped an hour ahead of its arrival and the next an hour behind, so the watermark delay is just
over two hours and no on-time move is dropped as late data.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridfall.functions.clock import (
    from_instant,
    timedelta_to_micros,
    timestamp_ntz_literal,
    to_instant,
    to_micros,
)
from gridfall.functions.messages import (
    CLOCK_TOLERANCE,
    LIVE_MOVE_FIELDS,
    is_within_clock_tolerance,
)
from gridfall.functions.moves import parse_int, is_invalid_move, is_concluding
from gridfall.functions.values import percent, sums
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.operators.records import nationalities
from gridfall.operators.stored import BatchTable, UpsertTable
from gridfall.plans.reporting import read_profiles
from gridfall.registry import job
from gridfall.schemas import FEED_SCHEMAS, RAW_MOVE_SCHEMA
from gridfall.sources.tables import stream_table
from gridfall.storage import WorkFolder
from gridfall.streaming.job import StreamJob, deduplicate_within_batches

WATERMARK_DELAY = 2 * CLOCK_TOLERANCE + timedelta(seconds=1)
MAX_GAME_TIME = timedelta(hours=1)
INACTIVITY_TIMEOUT = timedelta(minutes=30)
OPENING_SALT_BUCKETS = 8


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"


def _filter_on_time(messages: DataFrame) -> DataFrame:
    return messages.where(is_within_clock_tolerance()).select(*LIVE_MOVE_FIELDS)


def _with_watermark(moves: DataFrame) -> DataFrame:
    events = moves.withColumn("event_time", to_instant(F.col("played_at")))
    return events.withWatermark("event_time", _format_interval(WATERMARK_DELAY))


def _deduplicate_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate moves, evicting each from state once the watermark passes it."""
    return _with_watermark(deduplicate_within_batches(moves)).dropDuplicates()


class MoveDeduplication(StreamJob):
    """Appends deduplicated on-time moves and routes early or late messages to a side table."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        moves = _deduplicate_moves(_filter_on_time(stream)).drop("event_time")
        return {
            "moves": self.appending(moves, "moves"),
            "untimely": self.appending(
                stream.where(~is_within_clock_tolerance()), "untimely"
            ),
        }

    def result(self) -> DataFrame:
        return self.read_appended(
            "moves", f"{RAW_MOVE_SCHEMA}, played_at timestamp_ntz"
        )

    def untimely(self) -> DataFrame:
        return self.read_appended("untimely", FEED_SCHEMAS["live_moves"])


class GameAnnouncements(StreamJob):
    """Joins each opening move with the concluding moves that follow within `MAX_GAME_TIME`.

    The join key includes the hour of the opening to avoid skew from ids that are reused all day.
    Within each hour, openings are salted into `salts` buckets and endings are replicated to every
    bucket. The number of salt buckets must not change when a job resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        salts: int = OPENING_SALT_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.salts = salts

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        moves = _filter_on_time(stream).where(F.isnotnull("game_id"))
        period = F.floor(
            F.unix_micros("event_time") / timedelta_to_micros(MAX_GAME_TIME)
        )
        openings = _deduplicate_moves(
            moves.where(parse_int("move_number") == 1)
        ).select(
            "game_id",
            period.alias("period"),
            F.pmod(F.hash(*LIVE_MOVE_FIELDS), F.lit(self.salts)).alias("salt"),
            F.col("event_time").alias("start"),
            F.col("player_id").alias("initial_player"),
            F.col("grid_column").alias("initial_column"),
            F.col("played_at").alias("opened_at"),
        )
        endings = _deduplicate_moves(moves.where(is_concluding())).select(
            F.col("game_id").alias("ended_game"),
            F.explode(F.array(period - 1, period)).alias("possible_period"),
            F.explode(F.lit(list(range(self.salts)))).alias("possible_salt"),
            F.col("event_time").alias("end"),
            F.col("player_id").alias("concluding_player"),
            "result",
            F.col("played_at").alias("concluded_at"),
        )
        joined = openings.join(
            endings,
            (F.col("game_id") == F.col("ended_game"))
            & (F.col("period") == F.col("possible_period"))
            & (F.col("salt") == F.col("possible_salt"))
            & (F.col("end") >= F.col("start"))
            & (F.col("end") <= F.col("start") + MAX_GAME_TIME),
        )
        join_keys = ("period", "salt", "ended_game", "possible_period", "possible_salt")
        finished_games = joined.drop(*join_keys, "start", "end")
        return {"finished": self.appending(finished_games, "finished")}

    def result(self) -> DataFrame:
        return self.read_appended(
            "finished",
            "game_id string, initial_player string, initial_column string, "
            "opened_at timestamp_ntz, concluding_player string, result string, "
            "concluded_at timestamp_ntz",
        )


class InvalidMoveRate(StreamJob):
    """Tracks the invalid message rate per one-hour sliding window, including open windows."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "window_start timestamp_ntz, message_count bigint, bad_count bigint, "
            "bad_percent decimal(5,2)"
        )
        self.windows = UpsertTable(
            spark, f"{self.folder}/windows", schema, ["window_start"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_invalid = is_invalid_move() | F.isnull("game_id")
        updated_windows = (
            _with_watermark(_filter_on_time(stream))
            .select("event_time", is_invalid.alias("is_bad"))
            .groupBy(F.window("event_time", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("message_count"),
                F.count_if("is_bad").alias("bad_count"),
            )
            .withColumn("window_start", from_instant(F.col("window.start")))
            .withColumn("bad_percent", percent("bad_count", "message_count"))
        )
        return {"windows": self.merging(updated_windows, self.windows)}

    def result(self) -> DataFrame:
        return self.windows.read()


class StallAlerts(StreamJob):
    """Appends an alert when a game without a result is idle for more than `INACTIVITY_TIMEOUT`.

    Incoming messages advance the watermark. When the whole feed is idle, use `tick` to advance it.
    """

    emits_on_silence = True

    def tick(self, now: datetime) -> None:
        """Write a heartbeat signaling that all messages received before `now` were processed."""
        heartbeat = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(now).alias("played_at")
        )
        heartbeat.write.parquet(f"{self.folder}/ticks", mode="append")

    def end_feed(self) -> None:
        """Signal the end of the stream so that the next batch evaluates all open games."""
        self.tick(datetime.max)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        heartbeat_reader = self.spark.readStream.schema("played_at timestamp_ntz")
        moves = _filter_on_time(stream).where(F.isnotnull("game_id"))
        moves = moves.unionByName(
            heartbeat_reader.parquet(f"{self.folder}/ticks/*.parquet"),
            allowMissingColumns=True,
        )
        alerts = (
            _deduplicate_moves(moves)
            .groupBy(
                "game_id",
                F.session_window("event_time", _format_interval(INACTIVITY_TIMEOUT)),
            )
            .agg(
                F.max("played_at").alias("stalled_at"),
                F.count("*").alias("move_count"),
                F.bool_and(F.isnotnull("game_id") & ~is_concluding()).alias(
                    "is_stalled"
                ),
            )
            .where("is_stalled")
            .select("game_id", "stalled_at", "move_count")
        )
        return {"alerts": self.appending(alerts, "alerts")}

    def result(self) -> DataFrame:
        schema = "game_id string, stalled_at timestamp_ntz, move_count bigint"
        return self.read_appended("alerts", schema)


class PlayerSessions(StreamJob):
    """Sessionizes each player's moves, splitting on gaps longer than `INACTIVITY_TIMEOUT`.

    A session window would store all its game ids in one state row, which would grow without bound
    because the house player's session never ends. Instead, each batch appends partial aggregates
    per player, game and time bucket to `pieces`, and carries forward only the `spans` of open
    sessions. A bucket is as long as the timeout, so it never overlaps two sessions. Games are
    counted from `pieces` once, when a session closes and is appended to `sessions`. For open
    sessions, they are counted on read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        base_schema = (
            "player_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "move_count bigint"
        )
        self.pieces, self.spans, self.sessions = (
            BatchTable(spark, f"{self.folder}/{name}", f"{base_schema}, {extra_fields}")
            for name, extra_fields in (
                ("pieces", "game_id string, slot bigint"),
                ("spans", "first_batch bigint, is_open boolean"),
                ("sessions", "game_count bigint"),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        moves = _deduplicate_moves(
            _filter_on_time(stream).where(F.isnotnull("player_id"))
        )
        return {"sessions": moves.writeStream.foreachBatch(self.absorb)}

    def absorb(self, moves: DataFrame, batch_id: int) -> None:
        played_at = F.col("played_at")
        start = F.col("session_start")
        end = F.col("session_end")
        session_bounds = (
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
        )
        partial_aggs = self.pieces.write(
            batch_id,
            moves.withColumns(
                {
                    "session_start": played_at,
                    "session_end": played_at,
                    "slot": _time_bucket(played_at),
                }
            )
            .groupBy("player_id", "slot", "game_id")
            .agg(*session_bounds, F.count("*").alias("move_count")),
        )
        (max_event_micros,) = partial_aggs.agg(F.max(to_micros(end))).first()
        bucket_aggs = partial_aggs.groupBy("player_id", "slot").agg(
            *session_bounds, *sums("move_count")
        )
        open_sessions = self.spans.read_latest(before=batch_id).where("is_open")

        player_window = Window.partitionBy("player_id").orderBy(start)
        previous_end = F.max(end).over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.lit(max_event_micros).cast("bigint") - to_micros(end)
        spans = (
            open_sessions.unionByName(
                bucket_aggs.withColumn("first_batch", F.lit(batch_id)), True
            )
            .withColumn("after_pause", start - previous_end > INACTIVITY_TIMEOUT)
            .withColumn("session", F.count_if("after_pause").over(player_window))
            .groupBy("player_id", "session")
            .agg(
                *session_bounds,
                *sums("move_count"),
                F.min("first_batch").alias("first_batch"),
            )
            .withColumn(
                "is_open",
                idle_micros
                <= timedelta_to_micros(INACTIVITY_TIMEOUT + WATERMARK_DELAY),
            )
            .fillna({"is_open": True})
        )
        closed_sessions = self.spans.write(batch_id, spans).where("NOT is_open")
        self.sessions.write(
            batch_id, self._with_game_counts(closed_sessions, before=batch_id + 1)
        )

    def result(self) -> DataFrame:
        next_batch_id = max(self.sessions.batches(), default=-1) + 1
        open_sessions = self.spans.read_latest(next_batch_id).where("is_open")
        return self.sessions.read(next_batch_id).union(
            self._with_game_counts(open_sessions, next_batch_id)
        )

    def _with_game_counts(self, spans: DataFrame, before: int) -> DataFrame:
        (first_batch_id,) = spans.agg(
            F.coalesce(F.min("first_batch"), F.lit(before))
        ).first()
        partial_aggs = self.pieces.read_batches(range(first_batch_id, before)).select(
            "player_id", "slot", "game_id"
        )
        buckets = F.sequence(
            _time_bucket(F.col("session_start")), _time_bucket(F.col("session_end"))
        )
        return (
            lookup_join(
                partial_aggs,
                spans.withColumn("slot", F.explode(buckets)),
                ["player_id", "slot"],
            )
            .groupBy(*self.sessions.columns[:-1])
            .agg(F.count_distinct("game_id").alias("game_count"))
        )


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(to_micros(timestamp) / timedelta_to_micros(INACTIVITY_TIMEOUT))


class DailyParticipation(StreamJob):
    """Maintains game counts per day and nationality, using a static `profiles` table.

    The profiles table grows with the player base and moves are skewed toward one player, so the
    join runs per batch, where Spark can split a hot key. `counted` tracks the games already in the
    report; a batch reads it only from the earliest `first_batch` in its own date range onward.
    """

    _CELL = ("play_day", "nationality")

    def __init__(
        self, spark: SparkSession, profiles: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        key_schema = "play_day date, nationality string"
        self.nationalities = save_table(nationalities(profiles), "nationalities")
        self.counted = BatchTable(
            spark, f"{self.folder}/counted", f"{key_schema}, game_id string"
        )
        schema = f"{key_schema}, game_count bigint, first_batch bigint"
        self.report = UpsertTable(spark, f"{self.folder}/report", schema, self._CELL)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        moves = _filter_on_time(stream).where(F.isnotnull("game_id"))
        play_day = F.col("played_at").cast("date").alias("play_day")
        game_players = moves.select(play_day, "game_id", "player_id")
        return {"report": game_players.writeStream.foreachBatch(self.absorb)}

    def absorb(self, seats: DataFrame, batch_id: int) -> None:
        games = lookup_join(seats.distinct(), self.nationalities, ["player_id"]).drop(
            "player_id"
        )
        epoch_day = F.unix_date("play_day")
        with WorkFolder(self.spark, "arrived") as temp_dir:
            games, date_range = save_with_metrics(
                games.distinct(),
                "games",
                temp_dir,
                first=F.min(epoch_day),
                last=F.max(epoch_day),
            )
            in_date_range = epoch_day.between(date_range["first"], date_range["last"])
            existing_counts = self.report.read(before=batch_id).where(in_date_range)
            (first_batch_id,) = existing_counts.agg(
                F.coalesce(F.min("first_batch"), F.lit(batch_id))
            ).first()
            counted_games = self.counted.read_batches(
                range(first_batch_id, batch_id)
            ).where(in_date_range)
            new_games = self.counted.write(
                batch_id, lookup_join(games, counted_games, games.columns, "anti")
            )
        increments = new_games.select(*self._CELL, F.lit(1), F.lit(batch_id))
        grouped_counts = existing_counts.union(increments).groupBy(*self._CELL)
        min_first_batch = F.min("first_batch").alias("first_batch")
        self.report.merge(
            batch_id, grouped_counts.agg(*sums("game_count"), min_first_batch)
        )

    def result(self) -> DataFrame:
        return self.report.read().drop("first_batch")


def _stream_messages(
    spark: SparkSession, data_dir: str, batch_bytes: int | None
) -> DataFrame:
    """Stream the live feed. With `batch_bytes`, files must be written in `received_at` order."""
    return stream_table(spark, data_dir, "live_moves", maxBytesPerTrigger=batch_bytes)


@job
def stream_dedup_moves(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Emit each on-time move exactly once from a live feed with duplicate and delayed messages."""
    job = MoveDeduplication(spark, folder)
    return job.catch_up(_stream_messages(spark, data_dir, batch_bytes)).result()


@job
def stream_game_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Summarize the games that end within an hour of their opening move."""
    job = GameAnnouncements(spark, folder)
    return job.catch_up(_stream_messages(spark, data_dir, batch_bytes)).result()


@job
def stream_bad_move_rate(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Monitor the live feed's invalid move rate in one-hour windows sliding every 15 minutes."""
    return (
        InvalidMoveRate(spark, folder)
        .catch_up(_stream_messages(spark, data_dir, batch_bytes))
        .result()
    )


@job
def stream_player_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Sessionize each player's live moves and return both closed and open sessions."""
    return (
        PlayerSessions(spark, folder)
        .catch_up(_stream_messages(spark, data_dir, batch_bytes))
        .result()
    )


@job
def stream_stalled_games(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Alert whenever a game's session window closes without a result.

    Without `folder`, the feed is treated as complete and all open games time out at its end. With
    `folder`, the job is expected to resume, so games from the last few hours stay open until later
    messages resolve them.
    """
    job = StallAlerts(spark, folder)
    messages = _stream_messages(spark, data_dir, batch_bytes)
    if folder is None:
        job.catch_up(messages).end_feed()
    return job.catch_up(messages).result()


@job
def stream_nationality_participation(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Count games per nationality and day as they are played."""
    job = DailyParticipation(spark, read_profiles(spark, data_dir), folder)
    return job.catch_up(_stream_messages(spark, data_dir, batch_bytes)).result()
