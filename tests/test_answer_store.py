"""Replies judged once: repeats, failed calls, later runs. Tickets and the judge's answers are made up for the tests."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from ticketflow.operators.answer_store import client_judge, judge_once
from ticketflow.operators.inference import ModelError

ROWS = "ticket_id string, processed_at timestamp_ntz, subject string, description string, response_text string"
SETTINGS = {"model": "m1", "temperature": 0.2, "max_tokens": 200}
USABLE = ('{"output": {"contextual_relevance": true, "technical_accuracy": false, "professional_tone": true, '
          '"actionable_guidance": true}}')


def day(n):
    return None if n is None else dt.datetime(2025, 3, n, 9)


class Judge:
    """Notes each call in a folder; refuses prompts with "refuse" and garbles those with "garble" while told to."""

    def __init__(self, folder, failing):
        self.folder, self.failing = folder, failing

    def invoke(self, prompt, context):
        assert context["model"] and context["temperature"] == 0.2
        open(os.path.join(self.folder, os.urandom(8).hex()), "w").close()
        if self.failing and "refuse" in prompt:
            raise ModelError("no")
        return '{"output": ' if self.failing and "garble" in prompt else USABLE


def run(rows, scratch, failing=False, settings=SETTINGS):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls, exist_ok=True)
    before = len(os.listdir(calls))
    judge = client_judge(lambda: Judge(calls, failing), settings, base_delay=0.0)
    report = judge_once(rows, f"{scratch}/answers", f"{scratch}/verdicts", judge, settings).collect()
    days = {r.day and r.day.day: (r.replies, r.no_reply, r.asked, r.reused) for r in report}
    return days, len(os.listdir(calls)) - before


def test_each_question_is_asked_once_and_failures_again(spark, scratch):
    rows = spark.createDataFrame(
        [("a", day(2), "s", "d", "fine"), ("b", day(1), "s", "d", "fine"), ("c", day(1), "s", "d", None),
         ("d", day(2), None, "d", "fine"), ("e", day(2), "", "d", "fine"), ("f", None, "x", None, "late"),
         ("g", day(1), "x", "", "late"), ("h", day(3), "s", "d", "refuse"), ("i", day(3), "s", "d", "garble"),
         ("j", day(3), "sd", "", "fine"), ("j", day(3), "sd", "", "fine")], ROWS)
    report, calls = run(rows, scratch, failing=True)
    assert report == {None: (1, 0, 1, 0), 1: (3, 1, 1, 1), 2: (3, 0, 1, 2), 3: (4, 0, 3, 1)} and calls == 6
    verdicts = spark.read.parquet(f"{scratch}/verdicts")
    assert sorted(r.ticket_id for r in verdicts.collect()) == list("abcdefgjj")
    assert [r.ticket_id for r in verdicts.where(~F.col("professional_tone")).collect()] == ["c"]
    assert {r.error for r in spark.read.parquet(f"{scratch}/verdicts_failures").collect()} == {"model_error", "unparsable answer"}

    report, calls = run(rows, scratch)  # the judge has recovered: only the two failed questions are put again
    assert calls == 2 and report[3] == (4, 0, 2, 2) and report[1] == (3, 1, 0, 2)
    assert spark.read.parquet(f"{scratch}/verdicts").count() == 11
    assert run(rows, scratch) == ({None: (1, 0, 0, 1), 1: (3, 1, 0, 2), 2: (3, 0, 0, 3), 3: (4, 0, 0, 4)}, 0)
    assert run(rows, scratch, settings={**SETTINGS, "model": "m2"})[1] == 6  # another model answers for itself


def test_no_replies_at_all(spark, scratch):
    assert run(spark.createDataFrame([], ROWS), scratch) == ({}, 0)
    assert run(spark.createDataFrame([("a", day(1), "s", "d", None)], ROWS), scratch) == ({1: (1, 1, 0, 0)}, 0)
    assert not glob.glob(f"{scratch}/calls/*")
