import re
from random import Random

import pytest

from editlake.llm import boilerplate
from tests.compare import rows_of
from tests.llm.corpus import collect_by_doc_id, make_df


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (n, f"Menu\nown {n}\n\n  Menu\r\nfooter", None, site)
        for n, site in enumerate(["a", "", None])
    ]
    rows += [(n, "signature\nsignature", None, "a") for n in range(10, 60)]
    rows[2] = (2, "Menu\n\nmenu", None, None)
    cleaned = collect_by_doc_id(
        boilerplate.remove_boilerplate(make_df(spark, rows), min_sites=3)
    )
    assert [
        (cleaned[n].text, cleaned[n].n_lines, cleaned[n].n_removed_lines)
        for n in (0, 2, 10)
    ] == [
        ("own 0\n\nfooter", 5, 2),
        ("\nmenu", 3, 1),
        ("signature\nsignature", 2, 0),
    ]


@pytest.mark.parametrize("precision", [7, 12])
def test_threshold_is_exact_with_low_precision_sketches(spark, precision):
    site_counts = [*range(280, 321), 5, 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            None,
            f"s{site}",
        )
        for site in range(900)
    ]
    docs = make_df(spark, rows)
    lines = rows_of(
        boilerplate.find_boilerplate_lines(
            docs, min_sites=300, precision=precision
        ).select("exact", "n_sites")
    )
    assert lines == [
        (False, pytest.approx(900, rel=0.3)),
        *((True, n) for n in range(300, 321)),
    ]
    cleaned_text = collect_by_doc_id(
        boilerplate.remove_boilerplate(docs, min_sites=300, precision=precision)
    )[0].text
    assert list(map(int, re.findall(r"\d+", cleaned_text))) == [
        n for n in site_counts if n < 300
    ]


def test_removal_preserves_order_of_remaining_lines(spark):
    rng = Random(1)
    texts = [
        rng.choices(["shared", "shared", "", f"own {n}"], k=rng.randint(1, 9))
        for n in range(80)
    ]
    docs = make_df(
        spark,
        [(n, "\n".join(lines), None, f"site {n}") for n, lines in enumerate(texts)],
    )
    cleaned = rows_of(boilerplate.remove_boilerplate(docs).select("doc_id", "text"))
    assert cleaned == [
        (n, "\n".join(line for line in lines if line != "shared"))
        for n, lines in enumerate(texts)
    ]


def test_stripping_drops_only_documents_that_were_all_boilerplate(spark):
    rows = [(0, "Menu\nnews", "aa", "a", 9), (1, "Menu\n", "aa", "b", 5)]
    rows += [(2, "", None, "b", 0), (3, None, None, "b", 0)]
    stripped_df = boilerplate.strip_boilerplate(make_df(spark, rows), min_sites=2)
    assert rows_of(stripped_df) == [(0, "news", "aa", "a", 9), *rows[2:]]


def test_stripping_keeps_first_copy_of_document_duplicated_across_sites(spark):
    article = "headline\n\nfirst paragraph\nsecond paragraph"
    rows = [(n, article + "\r\n" * (n % 2), "aa", f"site {n}", 1) for n in range(4, 8)]
    rows += [(None, article, "aa", None, 1), (1, "headline\nown words", "aa", "a", 1)]
    rows += [(n, "headline", "aa", "a", 1) for n in range(10, 20)]
    stripped_df = boilerplate.strip_boilerplate(make_df(spark, rows))
    assert rows_of(stripped_df) == [(1, "own words", "aa", "a", 1), rows[0]]
