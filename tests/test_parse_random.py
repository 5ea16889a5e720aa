"""Date and time parsers agree with a Python model of the formats on
generated text, including impossible dates, odd offsets and stray blanks."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from caixa.functions import parse_day_first_date, parse_instant, parse_wall_clock

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?)?"
                 r"(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?")
DMY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
EPOCH = dt.datetime(1970, 1, 1)


def py_fields(text):
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    offset = 0 if zone in (None, "Z") else (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[4:6]))
    return local, offset


def py_instant_micros(text):
    f = py_fields(text)
    if f is None:
        return None
    utc = f[0] - dt.timedelta(minutes=f[1])
    return (utc - EPOCH) // dt.timedelta(microseconds=1)


def py_wall(text):
    f = py_fields(text)
    return None if f is None else f[0]


def py_dmy(text):
    m = DMY.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def generated(rng):
    out = []
    for _ in range(3000):
        y = rng.choice(["2024", "2023", "1999", "0001", "9999", "24"])
        mo = rng.choice(["01", "02", "12", "13", "00", "1"])
        d = rng.choice(["01", "28", "29", "30", "31", "32", "9"])
        date = f"{y}-{mo}-{d}"
        time = rng.choice(["", " 10:00:00", "T23:59:59", " 24:00:00", " 10:60:00", " 10:00:00.123",
                           "T00:00:00.123456789", " 1:00:00"])
        zone = rng.choice(["", "", "Z", "-03:00", "+00:00", "+05:30", "+19:00", "-3:00", "z"])
        tail = rng.choice(["", "", "", " ", "\n", "x"])
        head = rng.choice(["", "", "", " "])
        out.append(head + date + time + zone + tail)
        out.append(head + f"{rng.choice(['1', '05', '29', '31', '32'])}/{rng.choice(['2', '02', '12', '13'])}/"
                   f"{rng.choice(['1990', '2024', '2023', '24'])}" + tail)
    return out + [None, "", "invalid"]


def test_parsers_match_python_model(spark):
    texts = generated(random.Random(11))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", F.unix_micros(parse_instant("s")).alias("u"), parse_wall_clock("s").alias("w"),
                     parse_day_first_date("s").alias("d")).collect()
    wrong = []
    for r in rows:
        t = texts[r["i"]]
        if (r["u"], r["w"], r["d"]) != (py_instant_micros(t), py_wall(t), py_dmy(t)):
            wrong.append((t, r["u"], py_instant_micros(t), r["w"], py_wall(t), r["d"], py_dmy(t)))
    assert not wrong, wrong[:5]


def test_age_and_tenure_match_python_model(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    from caixa.functions import age_years, tenure_months
    as_of = dt.datetime(2025, 1, 1, 12, 0, 0)
    rng = random.Random(5)
    since = [as_of - dt.timedelta(seconds=rng.randint(-10 ** 7, 10 ** 9)) for _ in range(2000)]
    since += [as_of - dt.timedelta(days=d) for d in (15, 45, 75, 105, 0, 1, 29, 30, 31)]
    births = [dt.date(rng.randint(1900, 2030), rng.randint(1, 12), rng.randint(1, 28)) for _ in range(2000)]
    rows = [(i, s.strftime("%Y-%m-%d %H:%M:%S"), f"{b.day}/{b.month}/{b.year}") for i, (s, b) in
            enumerate(zip(since, births + births[:len(since) - len(births)]))]
    df = spark.createDataFrame(rows, "i int, s string, b string")
    got = df.select("i", tenure_months(parse_wall_clock("s"), as_of).alias("t"),
                    age_years(parse_day_first_date("b"), as_of).alias("a")).collect()
    for r in got:
        _, s, b = rows[r["i"]]
        days = (as_of - dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")) // dt.timedelta(days=1)
        tenure = int((Decimal(days) / Decimal(30)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        d, m, y = (int(x) for x in b.split("/"))
        age = (as_of.date() - dt.date(y, m, d)).days // 365
        assert (r["t"], r["a"]) == (tenure, age), (s, b, r)
