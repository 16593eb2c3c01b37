"""Brute-force reference implementations of the corpus operators, and a synthetic text generator."""

import random
import re
import zlib
from collections import defaultdict
from functools import cache
from hashlib import sha256

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tallyway.llm.tokens import resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "th er on an re he in ed".split(),
    "bb": "sch ung ä ü keit pf tz ge".split(),
    "cc": "ción ñ ado que os ll ue í".split(),
    "dd": "ка но ри ту мы ле ша во".split(),
}


def generate_text(seed, n_words, lang="aa"):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def words(text):
    return WORD_PATTERN.findall(text or "")


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text, name="word_bpe_49k.json"):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def exact_copies(docs):
    """Group (doc_id, text) pairs by text, ignoring whitespace, and return (doc_id, keep_id, group_size, kept, text_sha256)."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    )


def simhash(text, shingle_words=3):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_words + 1)) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(tokens[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def hamming_components(hashes, max_distance):
    """Group the keys of `hashes` into connected components by all-pairs Hamming distance."""
    edges = (
        (a, b)
        for a in hashes
        for b in hashes
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    )
    return connected_components(hashes, edges)


def remove_repeated_spans(docs, window=100):
    """Map each document ID to its removed (start, length) spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(dict(docs).items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def nearest(vectors, query_ids, k):
    """Return the top-k (vec_id, inner product) pairs for each query, excluding the query vector itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    result = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).cumsum(axis=1)[
            :, -1
        ]
        result[query_id] = [
            (ids[row], scores[row])
            for row in np.lexsort((ids, -scores))
            if ids[row] != query_id
        ][:k]
    return result
