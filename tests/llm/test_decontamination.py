import re
from random import Random

import pytest
from pyspark import TaskContext

from editlake.llm import decontamination
from tests.compare import rows_of
from tests.llm.corpus import BENCHMARK, documents, random_text, make_df


def normalised(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_hits(
    text: str, items: list[str], window: int
) -> tuple[int, int, list[str]]:
    words = normalised(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(normalised, items)):
        length = min(window, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("shard_chars", [10**6, 120])
def test_hits_and_items_match_brute_force_search(spark, shard_chars):
    rng = Random(1)

    def make_text(count: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "-", "_,\n"]) for _ in range(count)
        )

    items = [make_text(rng.choice([0, 2, 3, 5, 14])) for _ in range(25)]
    texts = [make_text(n % 40) for n in range(120)]
    benchmark = make_df(spark, enumerate(items), BENCHMARK)
    hits_df = decontamination.find_contamination(
        documents(spark, texts), benchmark, window=4, shard_chars=shard_chars
    )
    expected = [
        (doc_id, *reference_hits(text, items, 4)) for doc_id, text in enumerate(texts)
    ]
    assert rows_of(hits_df.select("doc_id", "n_words", "n_hit", "items")) == expected


def test_drops_documents_at_five_percent_overlap_and_strips_smaller_overlaps(
    spark, capsys
):
    rng = Random(2)
    item = random_text(rng, 30).split()
    window = " ".join(item[5:18]).upper()
    too_short = " ".join(item[:12])
    clean_texts = [random_text(rng, count) for count in (247, 248)]
    docs = documents(
        spark,
        [f"{clean_texts[0]} {window}", f"{clean_texts[1]}: {window}!", too_short, None],
    )
    cleaned_df = decontamination.decontaminate(
        docs, make_df(spark, [(None, " ".join(item))], BENCHMARK)
    )
    assert cleaned_df.columns == docs.columns
    assert [row[:2] for row in rows_of(cleaned_df)] == [
        (1, f"{clean_texts[1]}: !"),
        (2, too_short),
        (3, None),
    ]
    cleaned_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython")
        == 1
    )


def test_automata_are_built_on_executors(spark, monkeypatch):
    def build_in_task(sequences, width):
        if TaskContext.get() is None:
            raise RuntimeError("an automaton was built outside a task")
        return finder_cls(sequences, width)

    finder_cls = decontamination.WindowFinder
    monkeypatch.setattr(decontamination, "WindowFinder", build_in_task)
    items = [random_text(Random(n), 20) for n in range(3)]
    benchmark = make_df(spark, enumerate(items), BENCHMARK)
    hits_df = decontamination.find_contamination(
        documents(spark, items), benchmark, shard_chars=150
    )
    assert rows_of(hits_df.select("doc_id", "n_hit", "items")) == [
        (n, 20, [str(n)]) for n in range(3)
    ]


def test_empty_benchmark_produces_no_hits(spark):
    hits_df = decontamination.find_contamination(
        documents(spark, ["two words"]), make_df(spark, [], BENCHMARK)
    )
    assert rows_of(hits_df.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]
