"""Repeated runs of lines against a search through all runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adpulse.llm.line_dedup import remove_repeated_lines


def brute_force(texts: dict, min_chars: int) -> dict:
    """Texts without the lines of any run of min_chars that some run before equals."""
    lines = {i: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.strip()] for i, t in texts.items()}
    seen, removed = set(), {i: set() for i in texts}
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                run = lines[i][a:b]
                content = tuple(x for _, x in run)
                if content in seen and sum(map(len, content)) >= min_chars:
                    removed[i] |= {n for n, _ in run}
                seen.add(content)
    return {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if n not in removed[i]) for i, t in texts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force_on_short_lines(documents, seed):
    rng = random.Random(seed)
    pool = ["a", "b", "cc", "ddd", "", " ", "e", "eeeeeeee", "fffffffff"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14))) for _ in range(30)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(texts), 8).collect()}
    assert got == brute_force(dict(enumerate(texts)), 8)


def test_odd_texts_and_other_columns(documents, odd_texts):
    passage = "a passage that is long enough to be deleted\nand its second line"
    texts = odd_texts + [f"first\n{passage}\nend", f"second\n{passage}\nmore", passage]
    docs = documents(texts).withColumn("removed", F.lit("clash")).withColumn("line", F.lit(1))
    rows = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == brute_force(dict(enumerate(texts)), 40)
    last = rows[len(texts) - 1]
    assert (last.text, last.n_removed, last.removed) == ("", 2, "clash")
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_equal_rows_stay_equal(documents):
    text = "a line that is more than forty characters long\nshort"
    rows = remove_repeated_lines(documents([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, text), (1, ""), (1, ""), (2, "")], "null comes first"


def test_columns_of_any_name_are_kept(documents):
    text = "a line that is more than forty characters long"
    names = ["row", "lines", "text_id", "removed", "_doc", "_lines", "with.dot"]
    docs = documents([text, text]).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names if "." not in n})
    docs = docs.select("*", F.concat(F.lit("with.dot"), "doc_id").alias("with.dot"))
    rows = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert [rows[i]["text"] for i in (0, 1)] == [text, ""]
    assert all(rows[i][n] == f"{n}{i}" for i in (0, 1) for n in names)
