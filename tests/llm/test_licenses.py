from __future__ import annotations

import random
import textwrap
from fractions import Fraction

import pytest

from headway.definitions import render_sql_definition
from headway.llm.license_texts import TEMPLATES
from headway.llm.licenses import scan_licenses
from headway.llm.queries import license_report
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_same_rows, sorted_rows, run_reference_sql


@pytest.mark.parametrize(
    ("threshold", "pairs"),
    [("0.4", False), ("0.7", False), ("1", False), ("0.6", True)],
)
def test_candidate_filtering_has_no_false_negatives(table, threshold, pairs):
    def compute_containment(block: list[str], template: list[str]) -> Fraction:
        template_ngrams = {*template, *(zip(template, template[1:]) if pairs else ())}
        return Fraction(
            len(
                template_ngrams
                & {*block, *zip(block, block[1:]), *zip(block, block[2:])}
            ),
            len(template_ngrams),
        )

    rng = random.Random(3)
    vocab = [f"w{n}" for n in range(24)]
    templates = {
        f"t{n}": [" ".join(rng.sample(vocab, size))]
        for n, size in enumerate((3, 4, 5, 7, 10, 10))
    }
    docs = [
        [rng.choices(vocab, range(1, 25), k=rng.randint(0, 30)) for _ in range(5)]
        for _ in range(80)
    ]
    expected = [
        (doc_id, block_idx, label, float(score))
        for doc_id, blocks in enumerate(docs)
        for block_idx, block in enumerate(blocks)
        for label, (text,) in templates.items()
        if (score := compute_containment(block, text.split())) >= Fraction(threshold)
    ]
    rows = [
        (doc_id, "\n".join(map(" ".join, blocks))) for doc_id, blocks in enumerate(docs)
    ]
    result_df = scan_licenses(
        table(rows, DOCS_SCHEMA),
        templates,
        threshold=float(threshold),
        word_pairs=pairs,
    )
    assert (
        expected
        and sorted_rows(result_df.selectExpr("doc_id", "inline(matches)")) == expected
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, "Released under the MIT\tLicense."),
        (1, "Released under the MIT\tLicense."),
        (2, "mit\nlicense, GENERAL_public-license; mit licenseé"),
        (3, "word " * 200_000 + "\nAll rights reserved. Apache License"),
        (4, ""),
        (None, None),
    ]
    docs_df = table(
        [(*row, "x", 1) for row in rows], f"{DOCS_SCHEMA}, labels string, row int"
    )
    result_df = scan_licenses(docs_df).selectExpr(
        "doc_id", "n_words", "mentions.word", "labels", "score"
    )
    assert sorted_rows(result_df) == [
        (1, 5, [3], ["mit"], 1.0),
        (1, 5, [3], ["mit"], 1.0),
        (2, 7, [0, 2], ["gpl", "mit"], 0.0),
        (3, 200_005, [200_003], ["all-rights-reserved", "apache"], 1.0),
        (4, 0, [], [], 0.0),
        (None, 0, [], [], 0.0),
    ]
    assert scan_licenses(table([], DOCS_SCHEMA)).count() == 0


def test_report_matches_reference_sql(spark, tiny_dir):
    report_df = license_report(spark, tiny_dir)
    assert_same_rows(
        report_df.drop("labels", "score"),
        run_reference_sql(render_sql_definition("license_mentions"), tiny_dir),
    )
    labelled_rows = sorted_rows(report_df.filter("n_base > 0"), "base_labels", "labels")
    assert labelled_rows and all(
        set(base.split(",")) <= set(labels.split(",")) for base, labels in labelled_rows
    )


def test_report_detects_hard_wrapped_notices(spark, table, tmp_path):
    # Embed public license notices in synthetic files.
    notices = [
        (
            label,
            line_break.join(
                [
                    "Some file",
                    *textwrap.wrap(text, width, break_long_words=False),
                    "int main",
                ]
            ),
        )
        for label, texts in TEMPLATES.items()
        for text in texts
        for width in (1, 30, 72)
        for line_break in ("\n", "\r\n * ", "\n\n", "\nREM ")
    ]
    table(enumerate(text for _, text in notices), DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = zip(
        notices,
        sorted_rows(license_report(spark, str(tmp_path)), "doc_id", "labels", "score"),
        strict=True,
    )
    num_missed = sum(
        label not in labels.split(",") or score < 1
        for (label, _), (_, labels, score) in results
    )
    assert num_missed == 0


def test_matches_wrapped_notice_once_and_ignores_scattered_words(table):
    # Synthetic test data.
    notice = textwrap.fill(TEMPLATES["mpl"][0], 50)
    texts = [
        f"Read the\n{notice}\n\n{notice}",
        "That is all\nAll rights reserved.\nAll done",
        "All seats\nin the first five rows have equal rights\nand none of them can ever be reserved",
        "All seats were reserved for the civil rights march.",
        "The MIT student was released on bail after driving under the influence without a license.",
        None,
    ]
    result_df = scan_licenses(
        table(enumerate(texts), DOCS_SCHEMA), wrapped=True
    ).selectExpr("doc_id", "inline(matches)")
    assert sorted_rows(result_df) == [
        (0, 1, "mpl", 1.0),
        (0, 4, "mpl", 1.0),
        (1, 1, "all-rights-reserved", 1.0),
    ]
