"""Team revenue of ERP employees on the hand-made warehouse."""

from orderstar.plans.employees import revenue_rollup_by_manager
from orderstar.plans.warehouse import Warehouse
from tests.small_warehouse import small_warehouse


def test_team_revenue_needs_no_fact_keys(spark, monkeypatch):
    wh = small_warehouse(spark)
    monkeypatch.setattr(Warehouse, "open", lambda *_: wh)
    found = {r.employee_id: (r.own_orders, r.own_revenue, r.team_size, r.team_revenue)
             for r in revenue_rollup_by_manager(spark, "").collect()}
    assert found == {1: (1, 10, 1, 13), 2: (1, 3, 0, 3)}
    assert "_facts" not in wh.__dict__
