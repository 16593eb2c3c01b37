"""Per-file word operators: inverted index, keyword extraction and stop list assessment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    isnotnull,
    isnull,
    lit,
    log,
    octet_length,
    shiftright,
    sort_array,
    when,
)

from tallyway.operators.words.counting import remove_stopwords, tokenize, word_count
from tallyway.plans.ranking import get_top_k_per_group
from tallyway.plans.scratch import Staged, materialize, stage
from tallyway.plans.skew import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    compute_partition_count,
    with_group_sum,
)

LINE_BLOCK_BITS = 16
TEXT_BYTES_PER_TASK = 4 << 20
POSTINGS_PER_TASK = 500_000
_INDEX_SCHEMA = "word string, file_id long, block long, cnt long, line_nos array<long>"


def _add_file_count(
    counts: DataFrame, tasks: int | None = None, hot: list[str] | None = None
) -> DataFrame:
    """Add the document frequency `n_files` to a materialized table with one row per word and file."""
    return with_group_sum(counts, "word", lit(1), "n_files", tasks=tasks, hot=hot)


def postings(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build postings with each word's count and sorted `line_nos` per file and block of 65,536 line numbers.

    Blocks bound the row size regardless of file length. Input rows are deduplicated. Tokens need far more
    memory than the compressed text, so the partition count is based on the measured size of the text.
    """
    n_bytes = lines.agg(F.sum(octet_length("text"))).first()[0] or 0
    with_block = lines.select(
        "file_id",
        shiftright("line_no", LINE_BLOCK_BITS).alias("block"),
        "line_no",
        "text",
    )
    partitioned = with_block.repartition(
        compute_partition_count(lines.sparkSession, n_bytes, TEXT_BYTES_PER_TASK),
        "file_id",
        "block",
    )
    blocks = (
        tokenize(partitioned.distinct())
        .groupBy("word", "file_id", "block")
        .agg(
            count("*").alias("cnt"),
            sort_array(collect_set("line_no")).alias("line_nos"),
        )
    )
    return remove_stopwords(blocks, stop_words)


def _summarize_postings(blocks: DataFrame, *group_cols: str) -> Staged:
    """Compute `n_postings` per `word` and group, and find each `file_id` with multiple blocks, in a single scan."""
    grouped = blocks.groupingSets(
        [[*group_cols, "word"], ["file_id"]], *group_cols, "word", "file_id"
    )
    stats = grouped.agg(
        count("*").alias("n_postings"), (F.min("block") < F.max("block")).alias("long")
    )
    is_word = isnotnull("word")
    return stage(
        stats.filter(is_word | col("long")),
        n_postings=F.sum(when(is_word, col("n_postings"))),
    )


def _find_hot_words(summary: DataFrame) -> list[str]:
    """Find words with too many postings for one window partition. Small counts within a part file are ignored."""
    large_counts = summary.filter(col("n_postings") > MAX_GROUP_ROWS // 20)
    totals = large_counts.groupBy("word").agg(F.sum("n_postings").alias("total"))
    return [
        row.word
        for row in find_hot_keys(totals, "word", "total", MAX_GROUP_ROWS).collect()
    ]


def write_index(blocks: DataFrame, path: str) -> Staged:
    """Write `postings` to a new directory, sorted by word and file, along with each part file's word range.

    Returns the summary used to compute the ranges. Pass it to `merge_postings_by_file` to save an index scan.
    """
    staged = stage(blocks)
    sort_cols = ["word", "file_id", "block"]
    n_partitions = compute_partition_count(
        blocks.sparkSession, staged.count, POSTINGS_PER_TASK
    )
    staged.rows.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(f"{path}/postings")
    staged.discard()
    index_df = read_index(blocks.sparkSession, path).withColumn(
        "part", col("_metadata.file_name")
    )
    summary = _summarize_postings(index_df, "part")
    by_part_file = summary.rows.filter(isnotnull("part")).groupBy("part")
    by_part_file.agg(
        F.min("word").alias("first"), F.max("word").alias("last")
    ).write.parquet(f"{path}/ranges")
    return summary


def read_index(spark: SparkSession, path: str, word: str | None = None) -> DataFrame:
    """Read an index. When filtering by `word`, open only the part files whose range contains it (usually one)."""
    reader = spark.read.schema(_INDEX_SCHEMA)
    if word is None:
        return reader.parquet(f"{path}/postings")
    ranges = spark.read.parquet(f"{path}/ranges").filter(
        lit(word).between(col("first"), col("last"))
    )
    return reader.parquet(
        *(f"{path}/postings/{row.part}" for row in ranges.collect())
    ).filter(col("word") == word)


def merge_postings_by_file(
    blocks: DataFrame, summary: Staged | None = None
) -> DataFrame:
    """Merge materialized `postings` into one row per word and file, with the number of files containing the word.

    If available, pass the `summary` that `write_index` returned for these postings.
    """
    summary = summary or _summarize_postings(blocks)
    multi_block_files = stage(
        summary.rows.filter(isnotnull("file_id")).select("file_id")
    )
    hot_words = _find_hot_words(summary.rows)
    n_partitions = compute_partition_count(
        blocks.sparkSession, summary.metrics["n_postings"] or 0, POSTINGS_PER_TASK
    )
    if not multi_block_files.count:
        return _add_file_count(blocks.drop("block"), n_partitions, hot_words)
    merged_postings = (
        blocks.join(multi_block_files.rows, "file_id", "left_semi")
        .repartition(n_partitions, "word", "file_id")
        .groupBy("word", "file_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            sort_array(flatten(collect_list("line_nos"))).alias("line_nos"),
        )
    )
    single_block_postings = blocks.join(
        multi_block_files.rows, "file_id", "left_anti"
    ).drop("block")
    return _add_file_count(
        materialize(merged_postings).unionByName(single_block_postings),
        n_partitions,
        hot_words,
    )


def extract_file_keywords(
    lines: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` words in each file by TF-IDF `score`."""
    counts = materialize(word_count(lines, "file_id", stop_words=stop_words))
    total_files = counts.agg(count_distinct("file_id")).scalar()
    scored = _add_file_count(counts).withColumn(
        "score", col("cnt") * log(total_files / col("n_files"))
    )
    keywords = get_top_k_per_group(
        scored, ["file_id"], [F.round("score", 6).desc(), desc("word")], k
    )
    return keywords.select("file_id", "position", "word", "cnt", "score")


def assess_stop_list(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Label each stop word `used` or `unused`, and each unlisted word in at least half of the files `candidate`."""
    usage = (
        word_count(lines, "file_id")
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_files"))
    )
    listed_words = (
        stop_words.filter(isnotnull("word"))
        .select("word", lit(True).alias("listed"))
        .distinct()
    )
    total_files = lines.agg(count_distinct("file_id")).scalar()
    verdict = (
        when(isnull("listed"), "candidate")
        .when(col("cnt") > 0, "used")
        .otherwise("unused")
    )
    return (
        usage.join(listed_words, "word", "full")
        .fillna(0, ["cnt", "n_files"])
        .filter(isnotnull("listed") | (2 * col("n_files") >= total_files))
        .select("word", "cnt", "n_files", verdict.alias("verdict"))
    )
