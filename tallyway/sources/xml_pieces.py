"""Wrap each chunk of a large XML file as a standalone document for Spark's parser.

A chunk may start at any nesting depth, and inside a comment or similar markup. A first pass records, for every
possible initial lexer state, which elements the chunk closes and leaves open. A sequential scan of those summaries,
one row per chunk, resolves the actual initial states. Each chunk then gets start tags for the elements open before
it and end tags for those open after it. All chunks are well-formed if and only if the file is, and the file's text
is never collected in one place.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyway.plans.scratch import stage
from tallyway.plans.skew import broadcast_if_small

# Opening and closing delimiters of the lexer states in which `<` does not start a tag. State 0 is normal content.
_MARKUP_STATE_DELIMITERS = [
    ("", ""),
    ("<!--", "-->"),
    ("<![CDATA[", "]]>"),
    ("<?cut ", "?>"),
    ("<!DOCTYPE cut [", "]>"),
]
_MARKUP_STATE_END_PATTERNS = [
    re.compile(end) for end in ("", "-->", r"\]\]>", r"\?>", r"\]\s*>")
]
_MARKUP_PATTERN = re.compile(
    r"""<(?:(!--)|(!\[CDATA\[)|(\?)|(!DOCTYPE[^>\[]*\[)|(/?[^\s/>!]++)(?:[^>"'<]++|"[^"<]*"|'[^'<]*')*+>)"""
)
_PLACEHOLDER_ROOT = "<cut/>"

_TAG_NAMES_TYPE = pa.list_(pa.string())
_SCAN_RESULTS_TYPE = pa.list_(
    pa.struct(
        {
            "hiding": pa.int32(),
            "closed": pa.int32(),
            "opened": _TAG_NAMES_TYPE,
            "tagged": pa.bool_(),
        }
    )
)
_CHUNK_POSITION_TYPE = pa.list_(pa.int64())
_CHUNK_CONTEXT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "piece": _CHUNK_POSITION_TYPE,
        "before": pa.string(),
        "after": pa.string(),
        "resumed": _TAG_NAMES_TYPE,
        "resumed_from": _CHUNK_POSITION_TYPE,
        "unfinished": pa.string(),
    }
)


def _scan_chunk(text: str, state: int) -> dict:
    """Scan a chunk from the given lexer state.

    Return the final state, the number of earlier elements closed, the tags left open, and whether any tag was seen.
    """
    num_closed = 0
    open_tags = []
    has_tags = False
    position = 0
    while end_match := _MARKUP_STATE_END_PATTERNS[state].search(text, position):
        state = 0
        for markup in _MARKUP_PATTERN.finditer(text, end_match.end()):
            if not (name := markup[len(_MARKUP_STATE_DELIMITERS)]):
                state, position = markup.lastindex, markup.end()
                break
            has_tags = True
            if name[0] != "/":
                open_tags += [] if markup[0].endswith("/>") else [name]
            elif open_tags:
                open_tags.pop()
            else:
                num_closed += 1
        if not state:
            break
    return {
        "hiding": state,
        "closed": num_closed,
        "opened": open_tags,
        "tagged": has_tags,
    }


def _summarise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scan_results = [
            [_scan_chunk(text, state) for state in range(len(_MARKUP_STATE_DELIMITERS))]
            for text in batch["text"].to_pylist()
        ]
        yield batch.append_column(
            "outcomes", pa.array(scan_results, _SCAN_RESULTS_TYPE)
        )


def _build_chunk_contexts(summaries: pa.Table) -> pa.Table:
    """Build the prefix (`before`) and suffix (`after`) for each chunk of one file.

    Deeply nested ancestors are omitted unless the chunk closes them.
    """
    chunks = sorted(summaries.to_pylist(), key=lambda chunk: chunk["piece"])
    state = 0
    tag_stack = []
    root_seen = False
    child_start = None
    for chunk in chunks:
        scan_result = chunk["outcomes"][state]
        retained_depth = max(0, len(tag_stack) - scan_result["closed"])
        outer_tags = tag_stack[: min(3, retained_depth)]
        start_tags = "".join(
            f'<{name} cut="">' for name in outer_tags + tag_stack[retained_depth:]
        ) or (_PLACEHOLDER_ROOT if root_seen else "")
        chunk["before"] = (
            ""
            if chunk is chunks[0]
            else f" {start_tags}{_MARKUP_STATE_DELIMITERS[state][0]}"
        )
        if len(tag_stack) > 1:
            chunk["resumed"], chunk["resumed_from"] = tag_stack[1:3], child_start
        tag_stack[retained_depth:], state, root_seen = (
            scan_result["opened"],
            scan_result["hiding"],
            root_seen or scan_result["tagged"],
        )
        if len(tag_stack) > 1 >= retained_depth:
            chunk["unfinished"], child_start = tag_stack[1], chunk["piece"]
        end_tags = "".join(
            f"</{name}>" for name in reversed(outer_tags + scan_result["opened"])
        )
        chunk["after"] = (
            ""
            if chunk is chunks[-1]
            else f" {_MARKUP_STATE_DELIMITERS[state][1]}{end_tags if root_seen else _PLACEHOLDER_ROOT}"
        )
    return pa.Table.from_pylist(chunks, _CHUNK_CONTEXT_SCHEMA)


def wrap_chunks_as_documents(chunks_df: DataFrame) -> DataFrame:
    """Wrap each chunk's `text` as a standalone XML document. Chunks must have been split just before a `<`.

    A child of the root that spans chunks appears in each of them. In its first chunk, `unfinished` holds its name.
    In later chunks it comes first, without its attributes. There, `resumed` holds its name and that of its open
    child, if any, and `resumed_from` identifies the chunk where it started.
    """
    schema = chunks_df.withColumn(
        "outcomes", lit(None).cast(from_arrow_type(_SCAN_RESULTS_TYPE))
    ).schema
    staged = stage(chunks_df.mapInArrow(_summarise_chunks, schema))
    summaries = staged.rows.select("file", "piece", "outcomes")
    contexts_df = summaries.groupBy("file").applyInArrow(
        _build_chunk_contexts, from_arrow_schema(_CHUNK_CONTEXT_SCHEMA)
    )
    joined_df = staged.rows.join(
        broadcast_if_small(contexts_df, staged.count), ["file", "piece"]
    )
    return joined_df.withColumn("text", concat("before", "text", "after")).drop(
        "outcomes", "before", "after"
    )
