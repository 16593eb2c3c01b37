"""Detect the license of each file in a tree from its own notice or the nearest ancestor license file."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from tallyway.llm.buffers import split_batches_by_bytes
from tallyway.llm.documents import drop_null_ids
from tallyway.llm.license_notices import NoticeFinder, tokenize_words
from tallyway.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyway.llm.sharing import share
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    repartition_across_cores,
)

UNRECOGNISED_LICENSE = "NOASSERTION"
SLICE_BYTES = 1 << 20

# Every license notice contains at least one of these keywords.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|rights|copyright|public\W+domain|redistribut"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)
_TERM_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{N}+)?"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%|$)).*"
_BLOCK_COMMENT_PATTERN = r'(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z)'


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of the unigrams and bigrams in each `passage`."""
    words = passages.select(
        *keys,
        regexp_extract_all(lower("passage"), lit(_TERM_PATTERN), 0).alias("words")
    )
    next_words = F.slice("words", 2, array_size("words"))
    bigrams = array_compact(
        zip_with("words", next_words, lambda left, right: concat(left, lit(" "), right))
    )
    terms = words.select(*keys, explode(concat("words", bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _flatten_templates(templates: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    return [(name, text) for name, variants in templates.items() for text in variants]


def _unseen_term_idf(flat_templates: list[tuple[str, str]]) -> float:
    return 1 + math.log(1 + len(flat_templates))


def _build_inverted_index(
    spark: SparkSession, flat_templates: list[tuple[str, str]]
) -> DataFrame:
    """Map each template `term` to its `idf` and a posting list of templates and TF-IDF weights."""
    rows = [
        (template_id, *template) for template_id, template in enumerate(flat_templates)
    ]
    templates = spark.createDataFrame(
        rows, "template int, license string, passage string"
    ).repartition(1)
    idf = 1 + log(
        (1 + len(flat_templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weights = _compute_term_frequencies(templates, "template", "license").withColumn(
        "idf", idf
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    entries = weights.withColumn(
        "entry",
        struct("template", "license", norm.alias("norm"), weight.alias("weight")),
    )
    postings = stage(
        entries.groupBy("term", "idf").agg(collect_list("entry").alias("entries"))
    )
    return broadcast_if_small(postings.rows, postings.count)


def match_passages(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the best-matching `license`, with its `similarity` and `norm`, for each `passage_id`.

    Passages that share no term with any template are omitted. The score is TF-IDF cosine similarity. IDF is
    computed over the templates only, so a passage's result does not depend on the corpus; out-of-vocabulary terms
    get the maximum IDF. Ties are broken by license name, ascending.
    """
    flat_templates = _flatten_templates(templates)
    # Every step below groups by passage, so repartitioning once up front avoids shuffling the exploded terms.
    terms = _compute_term_frequencies(
        repartition_across_cores(passages, "passage_id"), "passage_id"
    )
    terms = terms.join(
        _build_inverted_index(passages.sparkSession, flat_templates), "term", "left"
    )
    tfidf = col("tf") * coalesce("idf", lit(_unseen_term_idf(flat_templates)))
    normalized = terms.withColumn(
        "own", tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("passage_id")))
    )
    grouped = normalized.select("passage_id", "own", inline("entries")).groupBy(
        "passage_id", "template", "license", "norm"
    )
    similarities = grouped.agg(
        F.round(F.sum(col("own") * col("weight")) / col("norm"), 9).alias("similarity")
    )
    closest = F.min(
        struct(
            -col("similarity"),
            "license",
            "similarity",
            F.round("norm", 6).alias("norm"),
        )
    )
    best_matches = similarities.groupBy("passage_id").agg(closest.alias("best"))
    return best_matches.select(
        "passage_id", "best.license", "best.similarity", "best.norm"
    )


def _extract_candidate_passages() -> Column:
    """Extract passages of `text` that may hold a notice: sentences, comments, paragraphs or a whole license file."""
    comments = concat(
        split("text", _CODE_LINE_PATTERN),
        regexp_extract_all("text", lit(_BLOCK_COMMENT_PATTERN), 0),
    )
    blocks = when(col("is_license_file"), array("text")).otherwise(comments)
    paragraphs = transform(
        array_union(blocks, array("text")),
        lambda block: split(block, _BLANK_LINE_PATTERN),
    )
    candidates = concat(
        split("text", _SENTENCE_BREAK_PATTERN), blocks, flatten(paragraphs)
    )
    return array_distinct(
        F.filter(candidates, lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN))
    )


def _build_notice_finder(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> NoticeFinder:
    flat_templates = _flatten_templates(templates)
    rows = _build_inverted_index(spark, flat_templates).collect()
    return NoticeFinder(
        postings={
            row.term: (
                row.idf,
                [(entry.template, entry.weight) for entry in row.entries],
            )
            for row in rows
        },
        unknown_idf=_unseen_term_idf(flat_templates),
        licenses=[name for name, _ in flat_templates],
        norms={entry.template: entry.norm for row in rows for entry in row.entries},
        longest=max(
            (len(tokenize_words(text)) for _, text in flat_templates), default=0
        ),
        cue=LICENSE_KEYWORD_PATTERN,
        min_similarity=min_similarity,
    )


def _extract_notices(
    batches: Iterator[pa.RecordBatch], finder: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        passages = list(
            map(
                finder.value.complete,
                batch["text"].to_pylist(),
                batch["passages"].to_pylist(),
            )
        )
        yield batch.select(["doc_id"]).append_column(
            "passages", pa.array(passages, batch["passages"].type)
        )


def _detect_declared_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Detect the licenses declared in each `doc_id`. Passages are deduplicated, so a shared notice is matched once."""
    finder = share(
        files.sparkSession,
        _build_notice_finder(files.sparkSession, templates, min_similarity),
    )
    texts = files.filter(col("text").rlike(LICENSE_KEYWORD_PATTERN)).withColumn(
        "text", make_valid_utf8("text")
    )
    texts = texts.select(
        "doc_id", "text", _extract_candidate_passages().alias("passages")
    )
    notices = texts.mapInArrow(
        partial(_extract_notices, finder=finder), texts.drop("text").schema
    )
    exploded = notices.select("doc_id", explode("passages").alias("passage"))
    doc_passages = materialize(
        exploded.withColumn("passage_id", unhex(sha2("passage", 256)))
    )
    distinct_passages = materialize(
        doc_passages.groupBy("passage_id", "passage").count()
    )
    matches = match_passages(distinct_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    hot_keys = find_hot_keys(distinct_passages, "passage_id", "count")
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("similarity") * col("norm"),
        "license",
        "similarity",
    )
    matches_by_doc = salted_join(
        doc_passages.select("doc_id", "passage_id"), matches, "passage_id", hot_keys
    ).groupBy("doc_id")
    best_matches = matches_by_doc.agg(
        F.min(sort_key).alias("best"),
        sort_array(collect_set("license")).alias("stated"),
    )
    return best_matches.select(
        "doc_id", col("best.license").alias("own_license"), "best.similarity", "stated"
    )


def _resolve_inherited_licenses(files: DataFrame, folders: DataFrame) -> DataFrame:
    """For each `folder`, return the nearest ancestor (or itself) with a license file, and the licenses found there."""
    license_names = sort_array(
        collect_set(coalesce("own_license", lit(UNRECOGNISED_LICENSE)))
    )
    folder_licenses = files.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(
        array_join(license_names, " AND ").alias("inherited")
    )
    depths = folders.withColumn(
        "depth", explode(sequence(lit(1), regexp_count("folder", lit("/"))))
    )
    ancestors = depths.selectExpr(
        "folder", "concat(substring_index(folder, '/', depth), '/') AS ancestor"
    )
    hot_keys = find_hot_keys(ancestors.groupBy("ancestor").count(), "ancestor", "count")
    licensed_ancestors = salted_join(ancestors, folder_licenses, "ancestor", hot_keys)
    nearest = licensed_ancestors.groupBy("folder").agg(
        F.max(struct("ancestor", "inherited")).alias("nearest")
    )
    return nearest.select("folder", "nearest.*")


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the license of each file, given a DataFrame with `doc_id`, `path` and `text` columns.

    Returns `doc_id`, `path`, `license`, its `origin`, the `license_folder` it was inherited from, the `similarity`
    of the file's own notice, and all licenses `stated` in the file. The origins, in order of precedence, are:

    - `license_file`: the file name matches `LICENSE_FILE_PATTERN`. If no template matches the text, the license
      is NOASSERTION.
    - `header`: a notice anywhere in the text matches a template with at least `min_similarity`. Multiple matches
      are ranked by similarity times template norm, which favors the most complete notice, then by license name.
      "All rights reserved" is used only if nothing else matches.
    - `inherited`: taken from the nearest enclosing folder with license files. Multiple licenses are joined by AND.
    - `none`: the license is null.

    A file with null or empty text declares no license but can inherit one. A file with a null or empty path cannot
    inherit. Rows with duplicate IDs are all returned and share their notices. Rows with a null ID are dropped.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    path_columns = {
        "folder": regexp_replace(
            concat(lit("/"), nullif(array_join(path_parts, "/"), lit(""))),
            r"[^/]+\z",
            "",
        ),
        "is_license_file": coalesce(
            try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
        ),
    }
    files = (
        drop_null_ids(files).select("doc_id", "path", "text").withColumns(path_columns)
    )
    scanned = materialize(
        files.drop("text").join(
            _detect_declared_licenses(files, templates, min_similarity),
            "doc_id",
            "left",
        )
    )
    with_folder = scanned.filter("folder IS NOT NULL")
    folders = materialize(with_folder.groupBy("folder").count())
    with_folder = salted_join(
        with_folder,
        _resolve_inherited_licenses(scanned, folders),
        "folder",
        find_hot_keys(folders, "folder", "count"),
        "left",
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("own_license"), "header")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    return with_folder.unionByName(
        scanned.filter("folder IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "path",
        coalesce(
            "own_license",
            when(col("is_license_file"), UNRECOGNISED_LICENSE),
            "inherited",
        ).alias("license"),
        origin.alias("origin"),
        when(origin == "inherited", col("ancestor")).alias("license_folder"),
        "similarity",
        coalesce("stated", array()).alias("stated"),
    )
