"""Verdict aggregation: nulls are left out, rounding is half to even on the double."""

from ticketflow.operators.evaluation import criterion_counts, criterion_counts_long, pass_rates, with_appropriateness

SCHEMA = ("verdict_id bigint, ticket_id string, contextual_relevance boolean, technical_accuracy boolean, "
          "professional_tone boolean, actionable_guidance boolean")


def test_null_verdicts_are_skipped(spark):
    rows = [(1, "a", True, True, True, None), (2, "b", None, None, None, None), (3, None, True, False, True, True)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.verdict_id: r.response_appropriateness for r in with_appropriateness(df).collect()}
    assert got == {1: True, 2: True, 3: False}
    counts = {r.criterion: (r.true_count, r.false_count) for r in criterion_counts(df).collect()}
    assert counts["actionable_guidance"] == (1, 0)
    assert counts["response_appropriateness"] == (2, 1)
    assert len(criterion_counts_long(df).collect()) == 10


def test_one_in_thirty_two_rounds_to_3_12(spark):
    rows = [(i, "t", i == 0, True, None, False) for i in range(32)]
    df = spark.createDataFrame(rows, SCHEMA)
    rates = {r.criterion: r.percentage_true for r in pass_rates(df).collect()}
    assert rates["contextual_relevance"] == 3.12
    assert rates["technical_accuracy"] == 100.0
    assert rates["professional_tone"] is None
    assert rates["actionable_guidance"] == 0.0
