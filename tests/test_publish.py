"""Publishing a whole run to a platform made up for the test, with refusals, failures and stops."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.plans.billing_run import BillingRun
from meterline.plans.publish import export_delivered_terms, publish_run


class Platform:
    """Takes requests except those of some customers, fails once for others, and may stop a run at a given call."""

    def __init__(self, stop_at: int | None = None) -> None:
        self.stop_at, self.calls, self.taken, self.sent = stop_at, 0, Counter(), Counter()

    def __call__(self, requests):
        self.calls += 1
        if self.calls == self.stop_at:
            raise ConnectionError("stopped")
        rows = []
        for r in requests.collect():
            self.sent[r.request_key] += 1
            end = r.customer_id[-1]
            code = 400 if (end, r.kind) in (("0", "contract"), ("2", "obligation")) else 500 if end in "14f" and self.sent[r.request_key] == 1 else 201
            self.taken[r.request_key] += code == 201
            rows.append((r.request_key, code, f'{{"payload":{{"id":"{r.kind}-{r.customer_id}"}}}}' if code == 201 else '{"message":"no"}'))
        return requests.sparkSession.createDataFrame(rows, "request_key string, status_code int, body string")


@pytest.fixture(scope="module")
def published(spark, sf0001):
    from meterline.plans.storage import scratch_path

    out, platform = scratch_path(spark, "publish-test"), Platform()
    return out, platform, publish_run(spark, sf0001, out, platform).collect()


def test_contract_ids_serve_every_step(spark, sf0001, published):
    out, platform, rows = published
    run = BillingRun.shared(spark, sf0001)
    plan = {r.customer_id: r for r in run.contract_matches.collect()}
    terms, events = Counter(r.customer_id for r in run.pruned_terms.select("customer_id").collect()), Counter()
    for r in run.billable_usage.collect():
        events[r.customer_id] += "prepaid" not in (r.event_type_name or "").lower()
    assert {r.customer_id for r in rows} == set(plan) and set(platform.taken.values()) <= {0, 1}
    for r in rows:
        end, known = r.customer_id[-1], plan[r.customer_id].existing_ids
        assert r.contract_id == (known[0] if known else None if end == "0" else f"contract-{r.customer_id}")
        assert r.obligations == (terms[r.customer_id] if r.contract_id and end != "2" else 0)
        assert r.usage_events == events[r.customer_id]
        assert not r.closed or r.contract_id


def test_terms_file_tells_what_became_of_each_term(spark, sf0001, published):
    out, _, rows = published
    contract = {r.customer_id: r.contract_id for r in rows}
    terms = export_delivered_terms(spark, sf0001, out).collect()
    assert len(terms) == BillingRun.shared(spark, sf0001).pruned_terms.count()
    for t in terms:
        expected = "NOT_SENT" if not contract.get(t.customer_id) else "FAILED" if t.customer_id[-1] == "2" else "SUCCESS"
        assert (t.push_status, t.contract_id) == (expected, contract.get(t.customer_id) or "")
        assert (t.push_error != "", t.billing_term_id != "") == (expected == "FAILED", expected == "SUCCESS")


@pytest.mark.parametrize("stop_at", [2, 4, 6])
def test_a_stopped_run_goes_on_without_sending_anything_twice(spark, sf0001, scratch, published, stop_at):
    platform = Platform(stop_at)
    with pytest.raises(ConnectionError):
        publish_run(spark, sf0001, scratch, platform)
    rows = publish_run(spark, sf0001, scratch, platform)
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, published[2]))
    assert max(platform.taken.values()) == 1
    before = Counter(platform.taken)
    publish_run(spark, sf0001, scratch, platform)
    assert platform.taken == before


def test_requests_are_logged_with_their_attempts(spark, published):
    out, platform, _ = published
    for kind in ("contract", "obligation", "usage_event"):
        sent = spark.read.parquet(f"{out}/log/{kind}/answers").groupBy("request_key").agg(F.count("*").alias("n")).collect()
        assert all(platform.sent[r.request_key] == r.n for r in sent)
