"""Test boilerplate line removal against a reference that uses exact distinct site counts."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_multiset
from weirline.llm.boilerplate import remove_boilerplate, clean_documents
from weirline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates


def remove_boilerplate_brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.encode().strip()] |= {site} - {None}
    boilerplate_lines = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if line.encode().strip() not in boilerplate_lines
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(10, 10), (300, 7)])
def test_removes_only_lines_at_or_above_site_threshold(spark, min_sites, sketch_bits):
    site_counts = [
        1,
        min_sites // 3,
        *range(min_sites - 3, min_sites + 3),
        3 * min_sites,
    ]
    rows = [
        (
            i,
            "\n\n".join(f"{n} sites, {k}" for n in site_counts for k in "abc" if i < n),
            f"s{i}",
        )
        for i in range(3 * min_sites)
    ]
    rows = [(i, f"{text}\npage {i}", site) for i, text, site in rows]
    common_line = f"{3 * min_sites} sites, a"
    rows += [(5000 + i, "one site's motto\nand more", "s0") for i in range(500)]
    rows += [(*row, None) for row in make_edge_case_rows(7000)]
    rows += [
        (8000, f"{min_sites - 1} sites, a", None),
        (8001, common_line, "s1"),
        (None, f"first\n \t{common_line}\r\n{common_line.upper()}\n", "s1"),
        (8002, "\n".join([common_line, "own"] * 30_000), "s2"),
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), "source", min_sites, sketch_bits
    )
    assert collect_multiset(cleaned_df) == collect_multiset(
        remove_boilerplate_brute_force(rows, min_sites)
    )


def test_cross_site_duplicates_keep_body_and_deduplicate_to_one_row(spark):
    rng = Random(0)
    footer = prose(rng, 100)
    exact_dup_body, near_dup_body = (
        "\n".join(prose(rng, 30) for _ in range(10)) for _ in range(2)
    )
    bodies = [exact_dup_body] * 12 + ["a short note"] * 12 + [near_dup_body]
    bodies += [apply_random_edits(rng, near_dup_body, 1) for _ in range(29)]
    bodies += [prose(rng, 200) for _ in range(50)] + ["less than its footer"]
    rows = [(i, f"{body}\n{footer}", f"s{i}") for i, body in enumerate(bodies)]
    rows += [(500 + i, text, "a mirror") for i, text, _ in rows] + [(999, footer, "s0")]

    cleaned_df = clean_documents(create_documents_df(spark, rows))
    assert collect_multiset(cleaned_df, "doc_id", "text") == collect_multiset(
        [*enumerate(bodies), *enumerate(bodies, 500)]
    )
    deduplicated_df = drop_near_duplicates(
        cleaned_df, SimilarityConfig(shingle_words=5, min_percent=80)
    )
    assert collect_multiset(deduplicated_df, "doc_id") == collect_multiset(
        (i,) for i in [0, 12, 24, *range(54, 105)]
    )


def test_no_python_runs_on_executors(spark, small_dir, monkeypatch):
    plans = []
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    write_parquet = type(docs.write).parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().toString())
        write_parquet(writer, path)

    monkeypatch.setattr(type(docs.write), "parquet", record_plan_and_write)
    plans.append(remove_boilerplate(docs)._jdf.queryExecution().toString())
    assert "partial_hll_sketch_agg" in "".join(plans)
    assert not re.search("EvalPython|InPandas|InArrow|ExistingRDD", "".join(plans))
