"""Grouping attempts into calls, answer parsing, and the retrying call operator.

Model answers and call logs below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketflow.operators.inference import (ModelError, TransientModelError, call_with_retry,
                                            complete)
from ticketflow.operators.model_calls import parsed_answers, retried_calls
from ticketflow.operators.sequence import with_position, with_predecessors

CALLS = ("call_id bigint, ticket_id string, step string, attempt int, model string, called_at timestamp, "
         "latency_ms int, status string, raw_output string, input_tokens int, output_tokens int")
T0 = dt.datetime(2025, 1, 1)


def call(cid, tid, step, attempt, status, raw=None, latency=10):
    return (cid, tid, step, attempt, "m", T0 + dt.timedelta(seconds=cid), latency, status, raw, None, None)


def test_attempts_group_into_calls(spark):
    rows = [call(1, "a", "reply", 1, "throttled"), call(2, "a", "reply", 2, "ok", "{}"),
            call(3, "b", "reply", 1, "timeout"), call(4, "c", "judge", 1, "ok"),   # interrupts b
            call(5, "b", "reply", 2, "ok"),                                         # orphan
            call(6, None, "synthesis", 1, "timeout"), call(7, None, "synthesis", 2, "timeout"),
            call(8, None, "synthesis", 3, "timeout"), call(9, None, "synthesis", 4, "timeout", latency=None),
            call(10, "d", "reply", 3, "ok")]
    df = spark.createDataFrame(rows, CALLS)
    got = {r.first_call_id: (r.attempts, r.final_status, r.succeeded, r.exhausted, r.total_latency_ms)
           for r in retried_calls(df).collect()}
    assert got == {1: (2, "ok", True, False, 20), 3: (1, "timeout", False, False, 10),
                   4: (1, "ok", True, False, 10), 5: (1, "ok", True, False, 10),
                   6: (4, "timeout", False, True, 30), 10: (1, "ok", True, False, 10)}


def test_positions_and_predecessors_cross_blocks(spark):
    df = spark.range(0, 50).select((F.col("id") * 7).alias("k"))
    pos = with_position(df, "k", partitions=4)
    assert sorted(r._pos for r in pos.collect()) == list(range(50))
    nb = with_predecessors(pos, "_pos", ["k"], depth=3, block=8)
    for r in nb.collect():
        for j in (1, 2, 3):
            want = (r._pos - j) * 7 if r._pos >= j else None
            assert r[f"k_{j}"] == want


def test_answers_parse_strictly(spark):
    ok = '{"output": {"customer_response": "Hi", "priority": "HIGH", "priority_reasoning": "x"}}'
    rows = [call(1, "a", "reply", 1, "ok", ok),
            call(2, "a", "reply", 1, "ok", "```json\n" + ok + "\n```"),
            call(3, "a", "reply", 1, "ok", "Here is the JSON:\n" + ok),
            call(4, "a", "reply", 1, "ok", ok[:-3]),
            call(5, "a", "reply", 1, "ok", '{"output": {"priority": "HIGH"}}'),
            call(6, "a", "judge", 1, "ok", '{"output": {"contextual_relevance": "true", "technical_accuracy": true}}'),
            call(7, "a", "sentiment", 1, "ok", '{"Sentiment": "MIXED", "SentimentScore": {"Mixed": 0.5, "Negative": "x"}}')]
    df = spark.createDataFrame(rows, CALLS)
    reply = {r.call_id: (r.parsed, r.response) for r in parsed_answers(df, "reply").collect()}
    assert reply == {1: (True, "Hi"), 2: (True, "Hi"), 3: (False, None), 4: (False, None), 5: (False, None)}
    judge = parsed_answers(df, "judge").collect()[0]
    assert judge.parsed and judge.contextual_relevance is None and judge.technical_accuracy is True
    s = parsed_answers(df, "sentiment").collect()[0]
    assert (s.sentiment, s.score_mixed, s.score_negative, s.score_neutral) == ("MIXED", 0.5, None, 0.0)


class Flaky:
    """Fails transiently a given number of times per prompt, then answers."""

    def __init__(self, failures):
        self.failures = failures
        self.calls = 0

    def invoke(self, prompt, context):
        self.calls += 1
        if context["attempt"] <= self.failures:
            raise TransientModelError("throttled")
        return "answer to " + prompt


class Broken:
    def invoke(self, prompt, context):
        raise ModelError("validation")


@pytest.mark.parametrize("failures,text,error,attempts,calls", [
    (0, "answer to p", None, 1, 1), (3, "answer to p", None, 4, 4), (4, None, "throttled", 4, 4)])
def test_retry_with_backoff(failures, text, error, attempts, calls):
    client, waits = Flaky(failures), []
    got = call_with_retry(client, "p", {}, sleep=waits.append)
    assert got == (text, error, attempts) and client.calls == calls
    assert len(waits) == min(failures, 3)
    assert all(0 <= w <= 2 ** k for k, w in enumerate(waits))


def test_permanent_errors_are_not_retried():
    assert call_with_retry(Broken(), "p", {}, sleep=lambda s: None) == (None, "model_error", 1)


def test_complete_is_one_row_per_input_and_independent_of_partitioning(spark):
    df = spark.range(40).select(F.col("id"), F.concat(F.lit("q"), F.col("id").cast("string")).alias("prompt"))
    a = complete(df.repartition(1), lambda: Flaky(1), keep=("id",), base_delay=0.0)
    b = complete(df.repartition(7), lambda: Flaky(1), keep=("id",), base_delay=0.0, concurrency=4)
    ra = sorted((r.id, r.text, r.error, r.attempts) for r in a.collect())
    rb = sorted((r.id, r.text, r.error, r.attempts) for r in b.collect())
    assert ra == rb and len(ra) == 40
    assert all(r[1] == f"answer to q{r[0]}" and r[3] == 2 for r in ra), ra[:3]


class Judge:
    """Answers every judge prompt the same way (made up for the test)."""

    def invoke(self, prompt, context):
        if "broken" in prompt:
            return '{"output": {"contextual_relevance": tru'
        return '```json\n{"output": {"contextual_relevance": true, "technical_accuracy": "true", ' \
               '"professional_tone": true, "actionable_guidance": true}}\n```'


def test_judging_with_a_client(spark):
    from ticketflow.operators.model_steps import verdicts_with_client
    rows = spark.createDataFrame(
        [("a", T0, "s", "d", "fine reply"), ("b", T0, "s", "d", None), ("c", T0, "s", "d", "broken reply")],
        "ticket_id string, processed_at timestamp_ntz, subject string, description string, response_text string")
    verdicts, failures = verdicts_with_client(rows, Judge, base_delay=0.0)
    got = {r.ticket_id: (r.contextual_relevance, r.technical_accuracy, r.response_appropriateness)
           for r in verdicts.collect()}
    assert got == {"a": (True, False, False), "b": (False, False, False)}
    assert [(r.key, r.stage, r.error) for r in failures.collect()] == [("c", "evaluate_response", "unparsable answer")]


def test_base64_payloads_decode(spark):
    import base64
    import json
    from ticketflow.operators.decode import decode_records
    good = base64.b64encode(json.dumps({"eventName": "TicketSubmitted"}).encode()).decode()
    df = spark.createDataFrame([(1, good), (2, "%%%not base64")], "seq_no bigint, value string")
    got = {r.seq_no: (r.decoded, r.event_name) for r in decode_records(df, base64=True).collect()}
    assert got == {1: (True, "TicketSubmitted"), 2: (False, None)}


class Writer:
    """Writes a fixed reply that quotes the ticket reference (made up for the test)."""

    def invoke(self, prompt, context):
        ref = prompt.split("Ticket reference: ")[1].split("\n")[0]
        if ref.endswith("9"):
            raise TransientModelError("timeout")
        return ('{"output": {"customer_response": "Dear customer, reference ' + ref +
                '", "priority": "NORMAL", "priority_reasoning": "question"}}')


def test_replies_with_a_client(spark):
    from ticketflow.operators.model_steps import replies_with_client
    inputs = spark.createDataFrame(
        [(1, "TKT-20250101-1001", "s", "d", "Ada", None, None, "P", "I"),
         (2, "TKT-20250101-1009", "s", "d", "Bo", "C", "NEGATIVE", "P", "I")],
        "seq_no bigint, ticket_id string, subject string, description string, customer_name string, "
        "company string, sentiment string, product string, issue_type string")
    replies, failures = replies_with_client(inputs, Writer, base_delay=0.0)
    got = [(r.seq_no, r.priority, r.ticket_id in r.response) for r in replies.collect()]
    assert got == [(1, "NORMAL", True)]
    assert [(f.key, f.stage, f.error) for f in failures.collect()] == [("TKT-20250101-1009", "generate_response", "timeout")]


class Comprehender:
    """A sentiment service that refuses long texts (made up for the test)."""

    def invoke(self, prompt, context):
        if len(prompt) > 20:
            raise ModelError("TextSizeLimitExceeded")
        return '{"Sentiment": "NEGATIVE", "SentimentScore": {"Mixed": 0.1, "Negative": 0.7, "Neutral": 0.2}}'


class Counting:
    """Notes the settings of each call in a file of its own, then answers (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def invoke(self, prompt, context):
        import os
        import uuid
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(f"{context['model']} {context['temperature']} {context['max_tokens']}")
        return '{"output": {"customer_response": "Hello", "priority": "NORMAL", "priority_reasoning": "question"}}'


def test_each_row_is_asked_once_with_the_settings_of_the_step(spark, scratch):
    import os
    from ticketflow.operators.model_steps import replies_with_client
    inputs = spark.createDataFrame(
        [(i, f"TKT-20250101-{1000 + i}", "s", "d", "Ada", "C", None, "P", "I") for i in range(10)],
        "seq_no bigint, ticket_id string, subject string, description string, customer_name string, "
        "company string, sentiment string, product string, issue_type string")
    replies, failures = replies_with_client(inputs, lambda: Counting(scratch), settings={"model": "m1"}, base_delay=0.0)
    assert (replies.count(), failures.count(), len(replies.collect())) == (10, 0, 10)
    calls = [open(os.path.join(scratch, name)).read() for name in os.listdir(scratch)]
    assert calls == ["m1 0.7 1000"] * 10
