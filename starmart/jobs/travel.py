"""Travel-mart jobs over a folder of raw tables."""

from __future__ import annotations

from starmart.plans import travel
from starmart.session import use_utc
from starmart.sources.tables import read_raw


def _t(spark, folder, name):
    use_utc(spark)
    return read_raw(spark, folder, name)


def arrivals_staging(spark, folder):
    """Arrival records with a passenger id and converted arrival and departure dates."""
    return travel.arrivals_staging(_t(spark, folder, "arrivals"))


def arrival_dates(spark, folder):
    """Calendar parts of each staged arrival (one row per passenger record)."""
    return travel.arrival_dates(travel.arrivals_staging(_t(spark, folder, "arrivals")))


def arrivals_fact(spark, folder):
    """Arrivals fact with typed codes and decoded travel mode and visa purpose."""
    return travel.arrivals_fact(travel.arrivals_staging(_t(spark, folder, "arrivals")))


def visitors_present_daily(spark, folder):
    """Visitors present in each destination state on each day, with that day's arrivals and departures."""
    return travel.visitors_present_daily(_t(spark, folder, "arrivals"), _t(spark, folder, "state_codes"))


def port_codes_split(spark, folder):
    """Port list with the label split into city and state."""
    return travel.port_codes_split(_t(spark, folder, "port_codes"))


def address_codes(spark, folder):
    """State code list as the address dimension."""
    return travel.address_codes(_t(spark, folder, "state_codes"))


def country_codes_int(spark, folder):
    """Country list with integer codes parsed from the padded text."""
    return travel.country_codes_int(_t(spark, folder, "country_codes"))


def us_airports(spark, folder):
    """US airports with the state taken from the region code."""
    return travel.us_airports(_t(spark, folder, "airport_codes"))


def arrivals_with_labels(spark, folder):
    """Arrivals fact with port, state and country labels."""
    fact = travel.arrivals_fact(travel.arrivals_staging(_t(spark, folder, "arrivals")))
    return travel.arrivals_with_labels(
        fact,
        travel.port_codes_split(_t(spark, folder, "port_codes")),
        travel.address_codes(_t(spark, folder, "state_codes")),
        travel.country_codes_int(_t(spark, folder, "country_codes")),
    )


def missing_departures_by_month(spark, folder):
    """Arrivals and arrivals without a departure per extract month."""
    return travel.missing_departures_by_month(_t(spark, folder, "arrivals"))


def tourist_arrivals_by_port_month(spark, folder):
    """Distinct pleasure-visa arrivals per port and month, with the port label."""
    return travel.tourist_arrivals_by_port_month(_t(spark, folder, "arrivals"), _t(spark, folder, "port_codes"))


def arrivals_by_mode_month(spark, folder):
    """Distinct arrivals per month and travel mode."""
    return travel.arrivals_by_mode_month(_t(spark, folder, "arrivals"))


def visa_overstays(spark, folder):
    """Departed arrivals per visa type and port, and those who left after their admitted-until date."""
    return travel.visa_overstays(_t(spark, folder, "arrivals"))


def overstays_by_residence(spark, folder):
    """Overstay counts and share per citizenship code, with the country name."""
    return travel.overstays_by_residence(_t(spark, folder, "arrivals"), _t(spark, folder, "country_codes"))


def busiest_port_days(spark, folder):
    """The three busiest arrival dates of each port."""
    return travel.busiest_port_days(_t(spark, folder, "arrivals"))


def arrivals_by_state_visa(spark, folder):
    """Distinct arrivals per destination state and visa purpose, with the state name."""
    return travel.arrivals_by_state_visa(_t(spark, folder, "arrivals"), _t(spark, folder, "state_codes"))


def stay_length_by_residence(spark, folder):
    """Average stay in days per citizenship code, with the country name."""
    return travel.stay_length_by_residence(_t(spark, folder, "arrivals"), _t(spark, folder, "country_codes"))


def top_stay_ports_by_country(spark, folder):
    """The three ports per citizenship code with the longest average stays."""
    return travel.top_stay_ports_by_country(_t(spark, folder, "arrivals"), _t(spark, folder, "country_codes"))


def approx_stay_quantiles_by_port(spark, folder):
    """Stay counts and approximate median and 90th-percentile stay per port."""
    return travel.approx_stay_quantiles_by_port(_t(spark, folder, "arrivals"))
