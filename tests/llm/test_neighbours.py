"""The neighbour index against a plain count of collisions.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from arealkit.llm.neighbours import Block, CollisionIndex


def made(n: int) -> np.ndarray:
    """Vectors of several lengths, among them copies and one with its opposite."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((n, 12)) * rng.uniform(0.5, 1, (n, 1))
    vectors[100:160] = vectors[3]
    vectors[5] = -vectors[4]
    return vectors


def test_candidates_are_the_vectors_that_collide_often_enough():
    vectors, wanted = made(1300), 500
    index = CollisionIndex(vectors, 32)
    lengths = np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors, axis=1).max()
    along = vectors / np.linalg.norm(vectors, axis=1).max() @ index.lines[:-1] + np.sqrt(1 - lengths**2)[:, None] * index.lines[-1]
    found = index.candidates(vectors[:40], wanted, 0.6)
    for query, mine in zip(vectors, found):
        # How wide the window must be for each vector to lie in it along 20 of the 32 directions.
        needed = np.sort(np.abs(along - query / np.linalg.norm(query) @ index.lines[:-1]), axis=1)[:, 19]
        assert mine.sum() >= wanted and needed[mine].max() < needed[~mine].min()


def test_queries_searched_together_find_what_each_finds_alone():
    vectors, ids = made(1300), np.arange(1300)
    vectors[::7] *= 0.3
    block = Block(vectors, ids, 32, 0.6, 0.4, 60)
    together = block.nearest(vectors[:40], ids[:40], 9)
    for at, (best, scores) in enumerate(together):
        (alone, alone_scores), = block.nearest(vectors[at : at + 1], ids[at : at + 1], 9)
        assert best.tolist() == alone.tolist() and scores.tolist() == alone_scores.tolist()
        assert len(best) == 9 and at not in best
