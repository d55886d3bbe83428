"""Travel mart against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starmart.jobs import travel as jobs
from starmart.plans import travel
from tests.compare import assert_same, duck

CASES = [
    (jobs.arrivals_staging, travel.ARRIVALS_STAGING_SQL, ("passid",)),
    (jobs.arrival_dates, travel.ARRIVAL_DATES_SQL, ("passid",)),
    (jobs.arrivals_fact, travel.ARRIVALS_FACT_SQL, ("passid",)),
    (jobs.port_codes_split, travel.PORT_CODES_SPLIT_SQL, ()),
    (jobs.address_codes, travel.ADDRESS_CODES_SQL, ()),
    (jobs.country_codes_int, travel.COUNTRY_CODES_INT_SQL, ()),
    (jobs.us_airports, travel.US_AIRPORTS_SQL, ()),
    (jobs.arrivals_with_labels, travel.ARRIVALS_WITH_LABELS_SQL, ()),
    (jobs.missing_departures_by_month, travel.MISSING_DEPARTURES_BY_MONTH_SQL, ()),
    (jobs.tourist_arrivals_by_port_month, travel.TOURIST_ARRIVALS_BY_PORT_MONTH_SQL, ()),
    (jobs.busiest_port_days, travel.BUSIEST_PORT_DAYS_SQL, ()),
    (jobs.arrivals_by_mode_month, travel.ARRIVALS_BY_MODE_MONTH_SQL, ()),
    (jobs.visa_overstays, travel.VISA_OVERSTAYS_SQL, ()),
    (jobs.overstays_by_residence, travel.OVERSTAYS_BY_RESIDENCE_SQL, ()),
    (jobs.arrivals_by_state_visa, travel.ARRIVALS_BY_STATE_VISA_SQL, ()),
    (jobs.stay_length_by_residence, travel.STAY_LENGTH_BY_RESIDENCE_SQL, ()),
    (jobs.top_stay_ports_by_country, travel.TOP_STAY_PORTS_BY_COUNTRY_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_reference_sql(spark, table_set, job, sql, drop):
    assert_same(job(spark, table_set), duck(table_set), sql, drop)


def test_passid_unique(spark, sf001):
    df = jobs.arrivals_staging(spark, sf001)
    assert df.count() == df.select("passid").distinct().count()


def test_stay_quantiles_meet_rank_bounds(spark, sf001):
    con = duck(sf001)
    stays = {}
    for port, stay in con.execute(
        "SELECT i94port, depdate - arrdate FROM (SELECT DISTINCT cicid, i94port, arrdate, depdate FROM arrivals "
        "WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate)"
    ).fetchall():
        stays.setdefault(port, []).append(stay)
    got = {r["i94port"]: r for r in jobs.approx_stay_quantiles_by_port(spark, sf001).collect()}
    assert set(got) == set(stays)
    for port, values in stays.items():
        n = len(values)
        row = got[port]
        assert row["stays"] == n
        for q, v in ((0.5, row["median_stay"]), (0.9, row["p90_stay"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
