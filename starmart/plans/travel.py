"""Travel-arrivals mart: staging, arrivals fact, date, port, address, country and airport dimensions.

Arrival records carry dates as days since 1960-01-01 (doubles). Staging
keeps records with an arrival date, gives each a passenger id once, and
converts both dates; the fact and the date dimension are derived from the
same staged rows so they share passid. Spark decides by measured size whether
a code list is broadcast to a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.codes import MODE_LABELS, VISA_LABELS, decode
from starmart.functions.text import SIGNED_INT, split_item
from starmart.functions.time import sas_date, sas_date_or_null, weekday_number
from starmart.operators.days import daily_levels
from starmart.operators.ids import sequence_id
from starmart.operators.ranking import top_k_per_group
from starmart.schemas import ARRIVAL_FIELDS
from starmart.sinks.versions import TableVersions

STAGING_COLUMNS = [
    "passid", "cicid", "i94yr", "i94mon", "i94cit", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94bir", "i94visa", "gender", "visatype", "arrivaldate", "departuredate",
]
FACT_COLUMNS = [
    "passid", "cic_id", "year", "month", "res_code", "port_code", "mode_code", "addr_code", "age",
    "visa_code", "gender", "arrivaldate", "departuredate", "mode", "visa",
]
DATE_COLUMNS = ["passid", "arrivaldate", "month", "year", "day", "week", "dayofweek"]


def arrivals_staging(arrivals: DataFrame) -> DataFrame:
    """Records with an arrival date, a unique passid, and converted arrival and departure dates.

    The filter runs before the id is assigned: a nondeterministic column
    would otherwise stop the filter from reaching the scan.
    """
    return _staged(arrivals.filter(F.col("arrdate").isNotNull()).select(*ARRIVAL_FIELDS), F.monotonically_increasing_id())


def _staged(kept: DataFrame, passid: Column) -> DataFrame:
    dep = F.coalesce(F.col("depdate"), F.lit(0.0))
    return kept.select(
        passid.alias("passid"),
        *[c for c in ARRIVAL_FIELDS if c != "depdate"],
        dep.alias("depdate"),
        sas_date("arrdate").alias("arrivaldate"),
        sas_date_or_null(dep).alias("departuredate"),
    ).select(*STAGING_COLUMNS)


def arrival_dates(staging: DataFrame) -> DataFrame:
    """Calendar parts of each staged record's arrival date (one row per passenger record)."""
    d = F.col("arrivaldate")
    return staging.select(
        "passid", "arrivaldate", F.month(d).alias("month"), F.year(d).alias("year"),
        F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("week"),
        weekday_number(d, "sunday1").alias("dayofweek"),
    )


def arrivals_fact(staging: DataFrame) -> DataFrame:
    """Typed codes with decoded travel mode and visa purpose; casts truncate toward zero.

    Casts are ``try_cast``: a value out of the target range becomes NULL
    rather than failing the whole job.
    """
    return staging.select(
        "passid",
        F.col("cicid").try_cast("long").alias("cic_id"),
        F.col("i94yr").try_cast("int").alias("year"),
        F.col("i94mon").try_cast("int").alias("month"),
        F.col("i94cit").try_cast("int").alias("res_code"),
        F.col("i94port").alias("port_code"),
        F.col("i94mode").try_cast("int").alias("mode_code"),
        F.col("i94addr").alias("addr_code"),
        F.col("i94bir").alias("age"),
        F.col("i94visa").alias("visa_code"),
        "gender", "arrivaldate", "departuredate",
        decode("i94mode", MODE_LABELS).alias("mode"),
        decode("i94visa", VISA_LABELS).alias("visa"),
    )


def load_extracts(star: TableVersions, arrivals: DataFrame) -> None:
    """Add monthly extracts to the arrivals fact and its date table; one delivered again replaces its earlier rows.

    Each ``source_file`` is one part of both tables, partitioned by year and
    month, and all parts are published together. Other extracts' parts, with
    their passenger ids, are not touched; new ids go on from the highest one given.
    """
    version, tables = star.newest()
    first = 1 + max((p["last_id"] for p in tables.get("immigration", [])), default=0)
    kept = arrivals.where("arrdate is not null")
    staged = sequence_id(kept, "passid", start=first, keep=[*ARRIVAL_FIELDS, "source_file"])
    extracts = sorted(r[0] for r in arrivals.select("source_file").distinct().collect())
    changed = {t: [p for p in tables.get(t, []) if p["extract"] not in extracts] for t in ("immigration", "arrival_dates")}
    last = first + staged.count() - 1
    for extract in extracts:
        rows = _staged(staged.where(F.col("source_file") == extract), F.col("passid"))
        for table, of_rows in (("immigration", arrivals_fact), ("arrival_dates", arrival_dates)):
            changed[table].append(star.write(table, of_rows(rows), ["passid"], ["year", "month"], extract=extract, last_id=last))
    star.publish(changed, version)
    star.remove_replaced()


def visitors_present_daily(arrivals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Visitors in each destination state on each day, from the arrival day through the departure day."""
    first, last = sas_date("arrdate"), sas_date("depdate")
    stays = arrivals.where("arrdate is not null and depdate <> 0").select("cicid", F.col("i94addr").alias("addr_code"), first.alias("first"), last.alias("last"))
    stays = stays.where("first <= last").dropDuplicates(["cicid"])

    def step(at: str, present: int, arrived: int, departed: int) -> Column:
        return F.struct(F.expr(at).alias("at"), *[F.lit(n).alias(c) for n, c in ((present, "present"), (arrived, "arrived"), (departed, "departed"))])

    steps = stays.select("addr_code", F.inline(F.array(step("first", 1, 1, 0), step("last", 0, 0, 1), step("date_add(last, 1)", -1, 0, 0))))
    days = daily_levels(steps, "addr_code", ["present"], "present", ["arrived", "departed"])
    names = state_codes.select(F.col("value").alias("addr_code"), F.col("i94addrl").alias("state_name"))
    return days.join(names, "addr_code", "left").select("addr_code", "day", "state_name", "present", "arrived", "departed")


def port_codes_split(port_codes: DataFrame) -> DataFrame:
    """Port list with the label split on commas into city and state, untrimmed."""
    return port_codes.select(
        F.col("value").alias("port_code"), F.col("i94prtl").alias("port_city"),
        split_item("i94prtl", ",", 0).alias("city"), split_item("i94prtl", ",", 1).alias("state"),
    )


def address_codes(state_codes: DataFrame) -> DataFrame:
    """State code list as (addr_code, addr_city), text unchanged."""
    return state_codes.select(F.col("value").alias("addr_code"), F.col("i94addrl").alias("addr_city"))


def country_codes_int(country_codes: DataFrame) -> DataFrame:
    """Country list with the code parsed as an int after trimming spaces; NULL when not an integer."""
    code = F.trim(F.col("value"))
    return country_codes.select(
        F.col("i94cntyl").alias("res_country"), F.when(code.rlike(SIGNED_INT), code.try_cast("int")).alias("res_code")
    )


def us_airports(airport_codes: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country with the state taken from the region code (item 1 of a split on '-')."""
    return airport_codes.filter(F.col("iso_country") == F.lit(country)).select(
        "name", "iso_country", "iso_region", "municipality", split_item("iso_region", "-", 1).alias("state")
    )


def arrivals_with_labels(fact: DataFrame, ports: DataFrame, addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """The fact with port, state and country labels (left joins; listed-twice codes fan out)."""
    j = (
        fact.join(ports.select("port_code", "city", "state"), "port_code", "left")
        .join(addresses, "addr_code", "left")
        .join(countries, "res_code", "left")
    )
    return j.select(
        "cic_id", "arrivaldate", "port_code", "city", "state", "addr_code", "addr_city",
        "res_code", "res_country", "mode", "visa",
    )


def _records(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(F.col("arrdate").isNotNull())


def missing_departures_by_month(arrivals: DataFrame) -> DataFrame:
    """Per extract month: distinct arrivals and those with no departure (NULL or 0)."""
    r = _records(arrivals)
    no_dep = F.col("depdate").isNull() | (F.col("depdate") == F.lit(0.0))
    out = r.groupBy(F.col("i94yr").try_cast("int").alias("year"), F.col("i94mon").try_cast("int").alias("month")).agg(
        F.count_distinct("cicid").alias("arrivals"),
        F.count_distinct(F.when(no_dep, F.col("cicid"))).alias("no_departure"),
    )
    return out.withColumn("share", F.col("no_departure") / F.col("arrivals"))


def tourist_arrivals_by_port_month(arrivals: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Distinct pleasure-visa arrivals per port and arrival month, with the port's label."""
    r = _records(arrivals).filter(F.col("i94visa") == F.lit(2.0))
    d = sas_date("arrdate")
    counts = r.groupBy(F.col("i94port").alias("port_code"), F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count_distinct("cicid").alias("tourists")
    )
    labels = port_codes.groupBy(F.col("value").alias("port_code")).agg(F.min("i94prtl").alias("port_label"))
    return counts.join(labels, "port_code", "left").select(
        "port_code", "port_label", "year", "month", "tourists"
    )


def arrivals_by_mode_month(arrivals: DataFrame) -> DataFrame:
    """Distinct arrivals per arrival month and decoded travel mode (NULL for unknown codes)."""
    r = _records(arrivals)
    d = sas_date("arrdate")
    return r.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), decode("i94mode", MODE_LABELS).alias("mode")).agg(
        F.count_distinct("cicid").alias("arrivals")
    )


def _departures_with_limit(arrivals: DataFrame) -> DataFrame:
    """Distinct departed records with a parsed admitted-until date (``_until``)."""
    r = (
        arrivals.filter(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") != F.lit(0.0)))
        .select("cicid", "visatype", "i94port", "i94cit", "depdate", "dtaddto")
        .distinct()
    )
    limit = F.to_date(F.try_to_timestamp(F.col("dtaddto"), F.lit("MMddyyyy")))
    return r.withColumn("_until", limit).filter(F.col("_until").isNotNull())


def overstays_by_residence(arrivals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Per citizenship code: departed arrivals with an admitted-until date, overstays and their share, with the country name."""
    r = _departures_with_limit(arrivals)
    out = r.groupBy(F.col("i94cit").try_cast("int").alias("res_code")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(sas_date("depdate") > F.col("_until")).alias("overstays"),
    )
    names = country_codes_int(country_codes).filter(F.col("res_code").isNotNull()).groupBy("res_code").agg(
        F.min("res_country").alias("res_country")
    )
    return out.join(names, "res_code", "left").select(
        "res_code", "res_country", "departures", "overstays", (F.col("overstays") / F.col("departures")).alias("overstay_share")
    )


def visa_overstays(arrivals: DataFrame) -> DataFrame:
    """Per visa type and port: departed arrivals with an admitted-until date, and those who left after it.

    Over distinct records with an arrival and a departure (not 0), the
    admitted-until date ``dtaddto`` (mmddyyyy) is parsed leniently: ``D/S``
    (duration of status), NULL and malformed text give no date and the
    record is left out. An overstay departs after that date.
    """
    r = _departures_with_limit(arrivals)
    out = r.groupBy("visatype", F.col("i94port").alias("port_code")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(sas_date("depdate") > F.col("_until")).alias("overstays"),
    )
    return out.withColumn("overstay_share", F.col("overstays") / F.col("departures"))


def busiest_port_days(arrivals: DataFrame, k: int = 3) -> DataFrame:
    """Per port, the k arrival dates with the most distinct arrivals (earlier date wins ties)."""
    r = _records(arrivals).filter(F.col("i94port").isNotNull())
    counts = r.groupBy(F.col("i94port").alias("port_code"), sas_date("arrdate").alias("arrivaldate")).agg(
        F.count_distinct("cicid").alias("arrivals")
    )
    ranked = top_k_per_group(counts, ["port_code"], [F.desc("arrivals"), F.asc("arrivaldate")], k)
    return ranked.select("port_code", F.col("rank").cast("int"), "arrivaldate", "arrivals")


def arrivals_by_state_visa(arrivals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Distinct arrivals per destination state code and visa purpose, with the state's name."""
    r = _records(arrivals)
    counts = r.groupBy(F.col("i94addr").alias("addr_code"), decode("i94visa", VISA_LABELS).alias("visa")).agg(
        F.count_distinct("cicid").alias("arrivals")
    )
    names = state_codes.select(F.col("value").alias("addr_code"), F.col("i94addrl").alias("state_name"))
    return counts.join(names, "addr_code", "left").select("addr_code", "state_name", "visa", "arrivals")


def _stays(arrivals: DataFrame) -> DataFrame:
    """Distinct records with a valid stay: both dates present, departure not 0 and not before arrival."""
    r = arrivals.filter(
        F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") != F.lit(0.0))
        & (F.col("depdate") >= F.col("arrdate"))
    )
    return r.select("cicid", "i94cit", "i94port", "arrdate", "depdate").distinct().withColumn(
        "stay", F.col("depdate") - F.col("arrdate")
    )


def stay_length_by_residence(arrivals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Average stay in days per citizenship code, with the country's name."""
    s = _stays(arrivals)
    per = s.groupBy(F.col("i94cit").try_cast("int").alias("res_code")).agg(
        F.count(F.lit(1)).alias("travellers"), F.avg("stay").alias("avg_stay_days")
    )
    names = country_codes_int(country_codes).filter(F.col("res_code").isNotNull()).groupBy("res_code").agg(
        F.min("res_country").alias("res_country")
    )
    return per.join(names, "res_code", "left").select("res_code", "res_country", "travellers", "avg_stay_days")


def top_stay_ports_by_country(arrivals: DataFrame, country_codes: DataFrame, k: int = 3, least: int = 5) -> DataFrame:
    """Per citizenship code, the k ports where its travellers stay longest on average, with the country's name.

    A port counts from ``least`` travellers on, so that one long stay doesn't
    lead the list. Equal averages go by port code. Travellers without a
    citizenship code or port are left out.
    """
    code = F.col("i94cit").try_cast("int")
    per = _stays(arrivals).filter(code.isNotNull() & F.col("i94port").isNotNull()).groupBy(
        code.alias("res_code"), F.col("i94port").alias("port_code")
    ).agg(F.count(F.lit(1)).alias("travellers"), F.avg("stay").alias("avg_stay_days"))
    ranked = top_k_per_group(per.filter(F.col("travellers") >= least), ["res_code"], [F.desc("avg_stay_days"), F.asc("port_code")], k)
    names = country_codes_int(country_codes).groupBy("res_code").agg(F.min("res_country").alias("res_country"))
    return ranked.join(names, "res_code", "left").select(
        "res_code", "res_country", F.col("rank").cast("int"), "port_code", "travellers", "avg_stay_days"
    )


def approx_stay_quantiles_by_port(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact stay counts and approximate median and 90th percentile of stay per port.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    busy port is summarised piecewise by every task; its rank error is about
    1/accuracy of the group size.
    """
    s = _stays(arrivals)
    per = s.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("stay", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "i94port", "stays", F.col("_q")[0].cast("double").alias("median_stay"), F.col("_q")[1].cast("double").alias("p90_stay")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SAS_DATE = "(DATE '1960-01-01' + CAST(floor({c}) AS INTEGER))"

ARRIVAL_DATES_SQL = f"""
WITH s AS (SELECT {_SAS_DATE.format(c='arrdate')} AS arrivaldate FROM arrivals WHERE arrdate IS NOT NULL)
SELECT arrivaldate, CAST(month(arrivaldate) AS INTEGER) AS month, CAST(year(arrivaldate) AS INTEGER) AS year,
       CAST(day(arrivaldate) AS INTEGER) AS day, CAST(weekofyear(arrivaldate) AS INTEGER) AS week,
       CAST(dayofweek(arrivaldate) + 1 AS INTEGER) AS dayofweek
FROM s
"""

ARRIVALS_STAGING_SQL = f"""
SELECT cicid, i94yr, i94mon, i94cit, i94port, arrdate, i94mode, i94addr, coalesce(depdate, 0) AS depdate,
       i94bir, i94visa, gender, visatype, {_SAS_DATE.format(c='arrdate')} AS arrivaldate,
       CASE WHEN coalesce(depdate, 0) <> 0 THEN CAST({_SAS_DATE.format(c='depdate')} AS TIMESTAMP) END AS departuredate
FROM arrivals WHERE arrdate IS NOT NULL
"""

ARRIVALS_FACT_SQL = f"""
SELECT CAST(trunc(cicid) AS BIGINT) AS cic_id, CAST(trunc(i94yr) AS INTEGER) AS year,
       CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94cit) AS INTEGER) AS res_code,
       i94port AS port_code, CAST(trunc(i94mode) AS INTEGER) AS mode_code, i94addr AS addr_code,
       i94bir AS age, i94visa AS visa_code, gender, {_SAS_DATE.format(c='arrdate')} AS arrivaldate,
       CASE WHEN coalesce(depdate, 0) <> 0 THEN CAST({_SAS_DATE.format(c='depdate')} AS TIMESTAMP) END AS departuredate,
       CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Notreported' END AS mode,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa
FROM arrivals WHERE arrdate IS NOT NULL
"""

VISITORS_PRESENT_DAILY_SQL = f"""
WITH stays AS (
  SELECT DISTINCT cicid, i94addr AS addr_code, {_SAS_DATE.format(c='arrdate')} AS first, {_SAS_DATE.format(c='depdate')} AS last
  FROM arrivals WHERE arrdate IS NOT NULL AND depdate <> 0
), days AS (
  SELECT addr_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, first, last FROM stays WHERE first <= last
)
SELECT addr_code, day, any_value(i94addrl) AS state_name, count(*) AS present, count(*) FILTER (day = first) AS arrived,
       count(*) FILTER (day = last) AS departed
FROM days LEFT JOIN state_codes ON value = addr_code GROUP BY 1, 2
"""

PORT_CODES_SPLIT_SQL = """
SELECT value AS port_code, i94prtl AS port_city, string_split(i94prtl, ',')[1] AS city,
       CASE WHEN len(string_split(i94prtl, ',')) >= 2 THEN string_split(i94prtl, ',')[2] END AS state
FROM port_codes
"""

ADDRESS_CODES_SQL = "SELECT value AS addr_code, i94addrl AS addr_city FROM state_codes"

COUNTRY_CODES_INT_SQL = """
SELECT i94cntyl AS res_country,
       CASE WHEN regexp_full_match(trim(value), '-?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS res_code
FROM country_codes
"""

US_AIRPORTS_SQL = """
SELECT name, iso_country, iso_region, municipality,
       CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state
FROM airport_codes WHERE iso_country = 'US'
"""

ARRIVALS_WITH_LABELS_SQL = f"""
WITH f AS ({ARRIVALS_FACT_SQL}), p AS ({PORT_CODES_SPLIT_SQL}), a AS ({ADDRESS_CODES_SQL}), c AS ({COUNTRY_CODES_INT_SQL})
SELECT f.cic_id, f.arrivaldate, f.port_code, p.city, p.state, f.addr_code, a.addr_city, f.res_code,
       c.res_country, f.mode, f.visa
FROM f LEFT JOIN p ON f.port_code = p.port_code LEFT JOIN a ON f.addr_code = a.addr_code
LEFT JOIN c ON f.res_code = c.res_code
"""

MISSING_DEPARTURES_BY_MONTH_SQL = """
SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
       count(DISTINCT cicid) AS arrivals,
       count(DISTINCT CASE WHEN depdate IS NULL OR depdate = 0 THEN cicid END) AS no_departure,
       count(DISTINCT CASE WHEN depdate IS NULL OR depdate = 0 THEN cicid END) / count(DISTINCT cicid) AS share
FROM arrivals WHERE arrdate IS NOT NULL GROUP BY 1, 2
"""

TOURIST_ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH t AS (SELECT i94port AS port_code, CAST(year({_SAS_DATE.format(c='arrdate')}) AS INTEGER) AS year,
                  CAST(month({_SAS_DATE.format(c='arrdate')}) AS INTEGER) AS month, count(DISTINCT cicid) AS tourists
           FROM arrivals WHERE i94visa = 2 AND arrdate IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT value, min(i94prtl) AS port_label FROM port_codes GROUP BY value)
SELECT t.port_code, l.port_label, t.year, t.month, t.tourists FROM t LEFT JOIN l ON t.port_code = l.value
"""

ARRIVALS_BY_MODE_MONTH_SQL = f"""
SELECT CAST(year({_SAS_DATE.format(c='arrdate')}) AS INTEGER) AS year,
       CAST(month({_SAS_DATE.format(c='arrdate')}) AS INTEGER) AS month,
       CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Notreported' END AS mode,
       count(DISTINCT cicid) AS arrivals
FROM arrivals WHERE arrdate IS NOT NULL GROUP BY 1, 2, 3
"""

OVERSTAYS_BY_RESIDENCE_SQL = f"""
WITH r AS (SELECT DISTINCT cicid, visatype, i94port, i94cit, depdate, dtaddto FROM arrivals
           WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate <> 0),
d AS (SELECT *, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until FROM r),
g AS (SELECT CAST(trunc(i94cit) AS INTEGER) AS res_code, count(*) AS departures,
             count(*) FILTER (WHERE {_SAS_DATE.format(c='depdate')} > until) AS overstays
      FROM d WHERE until IS NOT NULL GROUP BY 1),
n AS (SELECT res_code, min(res_country) AS res_country FROM ({COUNTRY_CODES_INT_SQL}) WHERE res_code IS NOT NULL GROUP BY 1)
SELECT g.res_code, n.res_country, g.departures, g.overstays, g.overstays / g.departures AS overstay_share
FROM g LEFT JOIN n ON g.res_code = n.res_code
"""

VISA_OVERSTAYS_SQL = f"""
WITH r AS (SELECT DISTINCT cicid, visatype, i94port, i94cit, depdate, dtaddto FROM arrivals
           WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate <> 0),
d AS (SELECT *, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until FROM r)
SELECT visatype, i94port AS port_code, count(*) AS departures,
       count(*) FILTER (WHERE {_SAS_DATE.format(c='depdate')} > until) AS overstays,
       count(*) FILTER (WHERE {_SAS_DATE.format(c='depdate')} > until) / count(*) AS overstay_share
FROM d WHERE until IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_PORT_DAYS_SQL = f"""
WITH c AS (SELECT i94port AS port_code, {_SAS_DATE.format(c='arrdate')} AS arrivaldate, count(DISTINCT cicid) AS arrivals
           FROM arrivals WHERE arrdate IS NOT NULL AND i94port IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, arrivaldate) AS INTEGER) AS rank FROM c)
SELECT port_code, rank, arrivaldate, arrivals FROM r WHERE rank <= 3
"""

ARRIVALS_BY_STATE_VISA_SQL = """
WITH c AS (SELECT i94addr AS addr_code,
                  CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa,
                  count(DISTINCT cicid) AS arrivals
           FROM arrivals WHERE arrdate IS NOT NULL GROUP BY 1, 2)
SELECT c.addr_code, s.i94addrl AS state_name, c.visa, c.arrivals FROM c LEFT JOIN state_codes s ON c.addr_code = s.value
"""

TOP_STAY_PORTS_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT DISTINCT cicid, i94cit, i94port, arrdate, depdate FROM arrivals
           WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate
             AND i94cit IS NOT NULL AND i94port IS NOT NULL),
g AS (SELECT CAST(trunc(i94cit) AS INTEGER) AS res_code, i94port AS port_code, count(*) AS travellers,
             avg(depdate - arrdate) AS avg_stay_days
      FROM s GROUP BY 1, 2 HAVING count(*) >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY res_code ORDER BY avg_stay_days DESC, port_code) AS rank FROM g),
n AS (SELECT res_code, min(res_country) AS res_country FROM ({COUNTRY_CODES_INT_SQL}) WHERE res_code IS NOT NULL GROUP BY 1)
SELECT r.res_code, n.res_country, CAST(r.rank AS INTEGER) AS rank, r.port_code, r.travellers, r.avg_stay_days
FROM r LEFT JOIN n ON r.res_code = n.res_code WHERE r.rank <= 3
"""

STAY_LENGTH_BY_RESIDENCE_SQL = f"""
WITH s AS (SELECT DISTINCT cicid, i94cit, arrdate, depdate FROM arrivals
           WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate),
g AS (SELECT CAST(trunc(i94cit) AS INTEGER) AS res_code, count(*) AS travellers, avg(depdate - arrdate) AS avg_stay_days
      FROM s GROUP BY 1),
n AS (SELECT res_code, min(res_country) AS res_country FROM ({COUNTRY_CODES_INT_SQL}) WHERE res_code IS NOT NULL GROUP BY 1)
SELECT g.res_code, n.res_country, g.travellers, g.avg_stay_days FROM g LEFT JOIN n ON g.res_code = n.res_code
"""
