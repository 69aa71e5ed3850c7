"""TF-IDF scoring of search queries against the posting lists of one document shard."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from knotwork.functions.scores import SCORE_DECIMALS
from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)

CANDIDATES_SCHEMA = "search bigint, doc_id bigint, score double"

_TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

ScoredPostings = tuple[np.ndarray, np.ndarray]


def find_top_k_candidates(
    searches: pa.Table, posting_lists: pa.Table, k: int, cache_threshold: int
) -> pa.Table:
    """Return the top-k candidate documents for each (search, words) row from (word, idf, postings) `posting_lists`.

    A document is scored from the posting list of the rarest query term it contains. A list's result therefore depends
    only on the query's more frequent terms, and is cached across searches if the list is longer than `cache_threshold`.
    """
    posting_lists = posting_lists.sort_by([("idf", "ascending"), ("word", "ascending")])
    term_to_id = {
        term: term_id for term_id, term in enumerate(posting_lists["word"].to_pylist())
    }
    tf_idf = [
        _compute_tf_idf(postings.values, idf)
        for postings, idf in zip(
            posting_lists["postings"], posting_lists["idf"].to_pylist()
        )
    ]

    def score_terms(term_ids: tuple[int, ...]) -> dict[int, float]:
        return _prune_to_top_k(
            *_score_last_posting_list([tf_idf[term_id] for term_id in term_ids]), k
        )

    score_terms_cached = cache(score_terms)
    search_ids = []
    doc_ids = []
    scores = []
    for search_id, query_terms in zip(
        searches["search"].to_pylist(), searches["words"].to_pylist()
    ):
        term_ids, candidates = (
            tuple(
                sorted(term_to_id[term] for term in query_terms if term in term_to_id)
            ),
            {},
        )
        for end, term_id in enumerate(term_ids, 1):
            candidates |= (
                score_terms_cached
                if len(tf_idf[term_id][0]) > cache_threshold
                else score_terms
            )(term_ids[:end])
        candidates = _prune_to_top_k(
            np.fromiter(candidates, np.int64),
            np.fromiter(candidates.values(), float),
            k,
        )
        search_ids += [search_id] * len(candidates)
        doc_ids += candidates
        scores += candidates.values()
    columns = [
        pa.array(search_ids, pa.int64()),
        pa.array(doc_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, ["search", "doc_id", "score"])


def _compute_tf_idf(postings: pa.StructArray, idf: float) -> ScoredPostings:
    doc_ids, term_frequencies = (column.to_numpy() for column in postings.flatten())
    return doc_ids, (1 + np.log(term_frequencies)) * idf


def _score_last_posting_list(posting_lists: Sequence[ScoredPostings]) -> ScoredPostings:
    """Score the documents in the last list by summing their weights over all lists. Lists must be sorted by doc id."""
    *other_lists, (doc_ids, last_weights) = posting_lists
    scores = np.zeros(len(doc_ids))
    for other_doc_ids, weights in other_lists:
        indices = other_doc_ids[:-1].searchsorted(doc_ids)
        scores += weights[indices] * (other_doc_ids[indices] == doc_ids)
    return doc_ids, scores + last_weights


def _prune_to_top_k(
    doc_ids: np.ndarray, scores: np.ndarray, k: int
) -> dict[int, float]:
    """Drop documents more than the rounding margin below the k-th best score, and keep the k smallest ids per score."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k] - _TIE_MARGIN
        doc_ids = doc_ids[is_candidate]
        scores = scores[is_candidate]
        order = np.lexsort((doc_ids, scores))
        tail = order[k:]
        selected = np.concatenate(
            [order[:k], tail[scores[tail] != scores[order[: len(tail)]]]]
        )
        doc_ids = doc_ids[selected]
        scores = scores[selected]
    return dict(zip(doc_ids.tolist(), scores.tolist()))
