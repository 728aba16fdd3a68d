"""Rule backends and reply checks on texts built here."""

from pyspark.sql import functions as F

from ticketflow.operators.rules import (escalation_window, priority_rule, reply_style, rubric_verdicts,
                                        with_cue_sentiment)


def test_cue_sentiment_scores_and_ties(spark):
    texts = ["This outage is unacceptable.", "Excellent, we love it.",
             "Excellent console but the delay is unacceptable.", "Please advise.",
             "We hoped for better.", "Unacceptable, unacceptable, UNACCEPTABLE!", "preexcellent lovely", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, description string")
    got = {r.id: r for r in with_cue_sentiment(df).collect()}
    assert [got[i].sentiment for i in range(8)] == ["NEGATIVE", "POSITIVE", "MIXED", "NEUTRAL", "NEUTRAL",
                                                      "NEGATIVE", "NEUTRAL", "NEUTRAL"]
    assert abs(got[0].score_negative - 2 / 3) < 1e-12 and abs(got[0].score_neutral - 1 / 3) < 1e-12
    for r in got.values():
        assert abs(r.score_mixed + r.score_negative + r.score_neutral + r.score_positive - 1) < 1e-9
    # weight 1 negative against neutral 1: a tie goes to NEUTRAL
    assert got[4].score_negative == got[4].score_neutral


def test_priority_rules_first_match_wins(spark):
    rows = [("We suspect a data breach", "", "POSITIVE", 1),
            ("Great product", "works", "POSITIVE", 2),
            ("Outage", "", "NEGATIVE", 3),
            ("", "This is outrageous.", "NEGATIVE", 4),
            ("", "The delay hurts.", "MIXED", 5),
            ("", "We are unable to connect in production.", "NEUTRAL", 6),
            ("", "A question about our test environment.", None, 7),
            ("", "Please advise.", None, 8),
            ("security", "incident", "NEUTRAL", 8)]
    df = spark.createDataFrame(rows, "subject string, description string, sentiment string, want int")
    out = df.select("want", priority_rule(F.col("subject"), F.col("description"), F.col("sentiment")).alias("rule"))
    assert [(r.want, r.rule) for r in out.collect()] == [(r[3], r[3]) for r in rows]


def test_escalation_window_is_exact(spark):
    df = spark.createDataFrame([("HIGH",), ("high",), (" HIGH",), ("CRITICAL",), (None,), ("NORMAL",)], "p string")
    assert [r.w for r in df.select(escalation_window(F.col("p")).alias("w")).collect()] == \
        ["2-4 hours", None, None, None, None, "2-3 business days"]


def test_rubric_checks(spark):
    def steps(n):
        return "\n".join(f"{i}. Check the console log." for i in range(1, n + 1))
    rows = [
        (1, "Vault Backup timeout:\n" + steps(1), "Vault Backup", "Timeout"),
        (2, "Vault Backup timeout:\r\n" + steps(2), "Vault Backup", "Timeout"),
        (3, "vault backup TIMEOUT\n" + steps(3), "Strata Vault Backup", "Timeout"),
        (4, "Vault Backup timeout\n" + steps(4), "Vault Backup", "Timeout"),
        (5, "We haven't seen the Vault Backup timeout. " + steps(2), "Vault Backup", "Timeout"),
        (6, "The customer's Vault Backup timeout. " + steps(2), "Vault Backup", "Timeout"),
        (7, "Vault Backup timeout! " + steps(2), "Vault Backup", "Timeout"),
        (8, None, "Vault Backup", "Timeout"),
    ]
    df = spark.createDataFrame(rows, "id int, response_text string, product string, issue_type string")
    got = {r.id: r for r in rubric_verdicts(df).collect()}
    assert [got[i].actionable_guidance for i in range(1, 5)] == [False, True, True, False]
    assert got[3].contextual_relevance is True
    assert got[5].professional_tone is False and got[6].professional_tone is True
    assert got[7].professional_tone is False
    assert (got[8].contextual_relevance, got[8].technical_accuracy, got[8].professional_tone,
            got[8].actionable_guidance, got[8].response_appropriateness) == (False,) * 5
    assert got[2].response_appropriateness is True


def test_reply_style(spark):
    long_text = " ".join(["word"] * 150)
    rows = [(1, "Short and fine."), (2, long_text), (3, "Don’t panic"), (4, "Fine ☀"), (5, None)]
    df = spark.createDataFrame(rows, "id int, response_text string")
    got = {r.id: r for r in reply_style(df).collect()}
    assert got[1].style_ok and got[1].words == 3
    assert not got[2].style_ok and got[2].words == 150
    assert got[3].contraction and got[4].emoji
    assert got[5].words is None and got[5].style_ok is False
