"""Test that fitting topic mixtures in bounded chunks matches fitting each file independently."""

import numpy as np
import pyarrow as pa

from tallyway.models import topics


def test_variable_length_files_are_fitted_in_bounded_chunks():
    rng = np.random.default_rng(0)
    sizes = [3000, 1, 40, 3000, 2500, 7, 3000, 41]
    term_probs = rng.dirichlet(np.ones(4000), 5).T
    files = [(rng.permutation(4000)[:size], rng.random(size)) for size in sizes]
    entries = [
        [{"term": term, "amount": weight} for term, weight in zip(*file)]
        for file in files
    ]
    entry_type = pa.struct({"term": pa.int32(), "amount": pa.float64()})
    batch = pa.record_batch(
        {
            "file_id": np.arange(len(files)),
            "entries": pa.array(entries, pa.list_(entry_type)),
        }
    )
    chunks = list(topics._fit_topic_mixtures([batch], term_probs))
    assert max(len(terms) for _, _, terms, _ in chunks) <= 8192

    fitted_mixtures = {
        file_id: mixture
        for ids, mixtures, _, _ in chunks
        for file_id, mixture in zip(ids.to_pylist(), mixtures)
    }
    expected_sums = np.zeros_like(term_probs)
    for file_id, (terms, weights) in enumerate(files):
        mixture = np.ones(5)
        for _ in range(topics.MIXTURE_ITERATIONS):
            weighted_posteriors = (
                mixture
                * term_probs[terms]
                * (weights / weights.sum() / (term_probs[terms] @ mixture))[:, None]
            )
            mixture = weighted_posteriors.sum(axis=0)
        expected_sums[terms] += weighted_posteriors
        assert np.allclose(fitted_mixtures[file_id], mixture, rtol=1e-9, atol=0)
    (actual_sums,) = topics._accumulate_topic_sums([batch], term_probs)
    assert np.allclose(
        np.column_stack(actual_sums.columns[1:]),
        expected_sums[expected_sums.any(axis=1)],
        rtol=1e-9,
        atol=0,
    )
