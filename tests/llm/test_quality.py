"""Tests for quality rule evaluation, quality policies and rule ablations."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stakelens.llm import quality
from stakelens.llm.jobs import ablate_quality_rules, judge_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_dir,
    create_documents_df,
    generate_text,
    run_reference_query,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    get_sample_dir,
)


def generate_lines(template: str) -> str:
    return "\n".join(template.format(generate_text(i, 30)) for i in range(10))


# Synthetic low-quality texts. Each fails exactly the rules listed in its key.
TEXTS_BY_FAILED_RULES = {
    (): generate_text(0),
    ("too_short",): generate_text(0, 49),
    ("repeated_phrases",): f"{generate_text(0, 30)} " * 2,
    ("too_long",): generate_text(0, 100_001),
    ("odd_word_length",): generate_text(0).replace(" ", "lengthened "),
    ("many_symbols",): generate_text(0).replace(" ", "| "),
    ("repeated_lines",): "\n".join(f"{generate_text(i, 30)}\nmenu" for i in range(5)),
    ("few_letters",): generate_text(0).replace(" ", "1234 "),
    ("mostly_capitals",): generate_text(0).upper(),
    ("trailing_ellipses",): generate_lines("{}…"),
    ("mostly_bullets",): generate_lines("  • {}"),
    ("trailing_ellipses", "mostly_bullets"): generate_lines("- {}..."),
}


def test_computes_expected_text_metrics(spark):
    quality_df = quality.evaluate_quality_rules(
        create_documents_df(spark, ["a b c d\n\n \na b c d\nA b c <é>\na b c d"])
    )
    assert_rows_equal(
        quality_df[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ],
        [(16, 18, 2, 2, 12)],
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_job_matches_reference_query(spark, tmp_path, source):
    edge_cases_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *TEXTS_BY_FAILED_RULES.values(), "x x x x", "x x x"]
    )
    data_dir = (
        get_sample_dir("sf0.01")
        if source == "sample"
        else create_corpus_dir(tmp_path, documents=edge_cases_df)
    )
    assert_tables_equal(
        judge_quality(spark, data_dir), run_reference_query("judge_quality", data_dir)
    )


def test_each_rule_sets_its_bit_and_policies_use_only_the_bitmask(spark):
    quality_df = quality.evaluate_quality_rules(
        create_documents_df(spark, list(TEXTS_BY_FAILED_RULES.values()))
    )["doc_id", "failures"]
    assert_rows_equal(
        quality_df, list(enumerate(map(quality.mask_of, TEXTS_BY_FAILED_RULES)))
    )
    for policy, expected_ids in (
        (quality.BASE_POLICY, [0, *range(3, 12)]),
        (quality.CURRENT_POLICY, [0, 3, 4, 6, 9, 10]),
    ):
        assert_rows_equal(
            quality.apply_quality_policy(quality_df, policy)
            .where("kept")
            .select("doc_id"),
            [(doc_id,) for doc_id in expected_ids],
        )


def test_ablations_match_applying_policy_without_each_rule(spark):
    quality_df = judge_quality(spark, get_sample_dir("sf0.01"))

    def count_kept_docs_and_words(policy: quality.QualityPolicy) -> tuple[int, int]:
        return (
            quality.apply_quality_policy(quality_df, policy)
            .where("kept")
            .agg(F.count("*"), F.sum("n_words"))
            .first()
        )

    failure_masks = [mask for (mask,) in collect_rows(quality_df.select("failures"))]
    expected = []
    for policy in quality.POLICIES:
        baseline_docs, baseline_words = count_kept_docs_and_words(policy)
        for rule in quality.RULES:
            ablated_policy = replace(
                policy, fatal={*policy.fatal} - {rule}, minor={*policy.minor} - {rule}
            )
            ablated_docs, ablated_words = count_kept_docs_and_words(ablated_policy)
            failure_count = sum(
                bool(mask & quality.mask_of([rule])) for mask in failure_masks
            )
            expected.append(
                (
                    policy.version,
                    rule,
                    baseline_docs,
                    failure_count,
                    ablated_docs - baseline_docs,
                    ablated_words - baseline_words,
                )
            )
    assert_rows_equal(ablate_quality_rules(spark, get_sample_dir("sf0.01")), expected)


def test_plan_has_no_python_udf_or_shuffle_and_tokenises_once(spark):
    kept_df = quality.apply_quality_policy(
        quality.evaluate_quality_rules(create_documents_df(spark, ["a"]))
    ).where("kept")
    plan = kept_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("sort_array") == 1


def test_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    colliding_columns = {name: F.lit(9) for name in ("words", "n_words", "failures")}
    docs_df = create_documents_df(spark, [(None, None)] * 2).withColumns(
        colliding_columns
    )
    assert_rows_equal(
        quality.evaluate_quality_rules(docs_df)["doc_id", "n_words", "failures"],
        [(None, 0, 1)] * 2,
    )
    assert quality.compute_rule_ablations(
        quality.evaluate_quality_rules(create_documents_df(spark, []))
    ).isEmpty()
