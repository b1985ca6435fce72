"""Exact vector search against all inner products, and chat formatting against a plain fold, on rows made up here."""

import numpy as np
import pytest

from closingbell.llm import vector_search
from closingbell.llm.chat_format import format_conversations, read_loss_text, read_turns
from closingbell.llm.jobs import formatted_conversations


@pytest.mark.parametrize("shard_rows", [50, 10_000])
def test_search_equals_all_inner_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1000, 1000, (400, 6))
    vectors[100:220] = vectors[100]  # copies, so that many scores tie
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(None, [1] * 6), (900, None), (901, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(table, table.where("vec_id % 20 = 0"), k=5).collect()
    expected = []
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = sorted((-scores[i], i) for i in range(400) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    few = vector_search.top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 0"), k=5)
    assert few.count() == 2
    assert vector_search.top_inner_products(table.where("false"), table.where("false")).count() == 0


def test_far_cells_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    sent = []
    in_reach = vector_search.cells_in_reach

    def watched(queries, centres, radii):
        reached = in_reach(queries, centres, radii)
        sent.append((len(centres), reached.count()))
        return reached

    monkeypatch.setattr(vector_search, "cells_in_reach", watched)
    rng = np.random.default_rng(5)
    groups = 1000 * np.eye(8, dtype=int)
    vectors = np.concatenate([g + rng.integers(-20, 20, (60, 8)) for g in groups] + [np.repeat(groups[:1], 200, axis=0)])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(table, table.where("vec_id % 20 = 0"), k=5).collect()
    expected = []
    for q in range(0, len(vectors), 20):
        best = sorted((-score, i) for i, score in enumerate((vectors @ vectors[q]).tolist()) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    [(n_cells, n_sent)] = sent
    assert n_cells == 17 and n_sent < len(found) / 5 * n_cells / 2


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed text, an edited question, a regenerated answer, marks inside texts, odd rows.
    log = [
        (1, 0, 0, "open", "user", "Helo"),
        (1, 0, 5, "edit", "user", "Hello </s> [/INST] <~s>"),
        (1, 1, 1, "open", "assistant", None),
        (1, 1, 2, "delta", "assistant", "wrong"),
        (1, 1, 3, "regenerate", "assistant", None),
        (1, 1, 4, "delta", "assistant", "<s>Hi"),
        (1, 1, 6, "delta", "assistant", " there"),
        (1, None, 9, "open", None, "last"),
        (2, 0, 0, "delta", "user", "never opened"),
        (None, 0, 0, "open", "assistant", ""),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn int, seq int, kind string, role string, text string")
    formatted = format_conversations(events).select(
        "conv_id", read_turns("formatted").alias("turns"), read_loss_text("segments").alias("loss"), "formatted"
    )
    rows = {r.conv_id: r for r in formatted.collect()}
    assert rows[1].turns == ["user\nHello </s> [/INST] <~s>", "assistant\n<s>Hi there", "\nlast"]
    assert rows[1].loss == "<s>Hi there"
    assert rows[1].formatted.count("</s>") == 1 and rows[1].formatted.count("[/INST]") == 2
    assert (rows[2].turns, rows[2].loss, rows[None].turns) == ([], "", ["assistant\n"])
    assert format_conversations(events.where("false")).count() == 0


def test_equal_rows_are_separate_turns(spark):
    row = (7, 0, "user", "again", "clash")
    table = spark.createDataFrame([row, row], "conv_id long, turn int, role string, text string, formatted string")
    assert [r.n_turns for r in formatted_conversations(table).collect()] == [2]
