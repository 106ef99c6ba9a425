import pytest

from simfleet.plans import optimization as opt
from simfleet.sources.tables import Tables

from .conftest import assert_same

CASES = [
    (opt.run_charge_line_detail, opt.CHARGE_LINE_DETAIL_SQL),
    (opt.run_push_charges_by_session, opt.PUSH_CHARGES_BY_SESSION_SQL),
    (opt.run_customer_charge_ranking, opt.CUSTOMER_CHARGE_RANKING_SQL),
    (opt.run_session_charge_summary, opt.SESSION_CHARGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_list_views_are_consistent(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    t = Tables(spark, d)
    queues = t.optimization_queue.collect()
    types = {}
    for q in queues:
        types.setdefault(q["instance_id"], set()).add(q["optimization_type_id"])
    cust = opt.customer_optimization_list(t).collect()
    carr = opt.carrier_optimization_list(t).collect()
    assert {r["instance_id"] for r in cust} == {i for i, ts in types.items() if max(ts) == 1}
    assert {r["instance_id"] for r in carr} == {i for i, ts in types.items() if max(ts) == 0}
    sessions = {}
    for q in queues:
        sessions.setdefault(q["session_id"], {}).setdefault(q["instance_id"], []).append(q)
    lines = opt.charge_lines(t).collect()
    for r in carr:
        inst = sessions[r["session_id"]]
        finished = sum(all(q["run_status_id"] == 6 for q in qs) for qs in inst.values())
        n_lines = sum(1 for line in lines if line["session_id"] == r["session_id"])
        assert r["download"] == (n_lines > 0 and finished == len(inst))
    for r in cust:
        assert r["pushed_charges"] == ("true" if r["session_id"] is not None else "false")
        if r["total_rate_charge_amt"] is not None and r["total_overage_charge_amt"] is not None:
            assert r["total_charges"] == r["total_rate_charge_amt"] + r["total_overage_charge_amt"]
