"""Streaming jobs for lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyway.functions.times import utc_date
from tallyway.operators.words.corpora import common_words, count_by_corpus
from tallyway.operators.words.counting import (
    RANKING_SIZE,
    get_max_count_per_word,
    frequency_order,
    remove_stopwords,
    tokenize,
    top_k,
    word_count,
)
from tallyway.plans.ranking import get_top_k_per_group
from tallyway.sinks.versioned import AppendTable, KeyedTable
from tallyway.sources.tables import SCHEMAS
from tallyway.streaming.job import StreamJob, EventTimeStreamJob


class RunningWordCountJob(StreamJob):
    """Maintains a running count per word. Each batch upserts only the words it contains."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark, f"{folder}/counts", "word string, cnt long", ["word"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return word_count(stream_df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.counts.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningCommonWordsJob(StreamJob):
    """Maintains the top `k` words common to two streaming corpora, combined by `tag_corpora`.

    Counts never decrease, so the new ranking needs only the previous ranking and the words updated by the batch.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        k: int = RANKING_SIZE,
    ):
        super().__init__(spark, folder)
        self.stop_words, self.k = stop_words, k
        self.ranking = KeyedTable(
            spark,
            f"{folder}/ranking",
            "position int, cnt long, word string",
            ["position"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_by_corpus(tokenize(stream_df.filter(col("corpus").isin(1, 2))))

    def process(self, batch_df: DataFrame, label: str) -> None:
        updated_df = common_words(remove_stopwords(batch_df, self.stop_words))
        candidates_df = get_max_count_per_word(
            updated_df.unionByName(self.result().drop("position"))
        )
        self.ranking.replace(top_k(candidates_df, self.k), label)

    def result(self) -> DataFrame:
        return self.ranking.read()


class DailyTopWordsJob(EventTimeStreamJob):
    """Maintains the top `k` words per UTC date of `written_at`. Each batch reranks only the affected dates."""

    schema = SCHEMAS["text_lines"]
    row_key = ["file_id", "line_no"]
    event_time = "written_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        k: int = RANKING_SIZE,
    ):
        super().__init__(spark, folder)
        self.stop_words, self.k = stop_words, k
        self.counts = AppendTable(
            spark, f"{folder}/counts", "written_on date, word string, cnt long"
        )
        ranking_schema = "written_on date, position int, word string, cnt long"
        self.rankings = KeyedTable(
            spark, f"{folder}/rankings", ranking_schema, ["written_on", "position"]
        )

    def count(self, on_time_df: DataFrame, label: str) -> None:
        dated_df = on_time_df.select(utc_date("written_at").alias("written_on"), "text")
        self.counts.append(
            word_count(dated_df, "written_on", stop_words=self.stop_words), label
        )
        affected_counts_df = self.counts.read_touched(label, "written_on")
        totals_df = affected_counts_df.groupBy("written_on", "word").agg(
            F.sum("cnt").alias("cnt")
        )
        self.rankings.upsert(
            get_top_k_per_group(totals_df, ["written_on"], frequency_order(), self.k),
            label,
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


class NewWordsJob(StreamJob):
    """Appends each previously unseen word to a vocabulary table, with the line where it first occurred."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "word string, arrived_at timestamp, file_id long, line_no long"
        self.vocabulary = AppendTable(spark, f"{folder}/vocabulary", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            struct("arrived_at", "file_id", "line_no").alias("line"), "text"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        first_seen_df = (
            tokenize(batch_df)
            .groupBy("word")
            .agg(F.min("line").alias("line"))
            .select("word", "line.*")
        )
        self.vocabulary.append(
            first_seen_df.join(self.result(), "word", "left_anti"), label
        )

    def result(self) -> DataFrame:
        return self.vocabulary.read()
