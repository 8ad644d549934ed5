"""Small built rows, odd ones included, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goldleaf.functions.text import WHITESPACE, clean, standardize, utrim
from goldleaf.functions.values import DATE_FORMATS, date_grade, first_timestamp, number_grade
from goldleaf.operators.matching import token_route
from goldleaf.operators.merge import dimension_upsert
from goldleaf.operators.sequence import carry_forward, dense_number
from goldleaf.plans.attributes import attribute_merge
from goldleaf.sources.tables import Tables


def test_trim_strips_unicode_white_space_and_is_idempotent(spark):
    # made up for the test: cells padded with tabs, ideographic and no-break spaces
    rows = [("　 abc\t",), (" x y ",), ("   ",), (None,), ("\n　\n",), ("a　b",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(utrim("c").alias("t"), utrim(utrim("c")).alias("tt"), clean("c").alias("k")).collect()
    assert [r.t for r in out] == ["abc", "x y", "", None, "", "a　b"]
    assert all(r.t == r.tt for r in out)
    assert [r.k for r in out] == ["abc", "x y", None, None, None, "a　b"]
    assert set(WHITESPACE) == {c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"}


def test_standardize_applies_steps_in_order(spark):
    df = spark.createDataFrame([(" ab ",), ("　",), (None,), (" 2024/03/05 ",), ("2024/3/5",)], "c string")
    up = df.select(standardize("c", [("trim", None), ("upper", None), ("blank_to_null", None)]).alias("v")).collect()
    assert [r.v for r in up] == ["AB", None, None, "2024/03/05", "2024/3/5"]
    dates = df.select(standardize("c", [("trim", None), ("reformat_date", "yyyy/MM/dd")]).alias("v")).collect()
    assert [r.v for r in dates][3] == "2024-03-05"
    assert [r.v for r in df.select(standardize("c", []).alias("v")).collect()][0] == "ab"
    with pytest.raises(ValueError):
        standardize("c", [("shout", None)])


def test_number_parser_cases(spark):
    cases = {
        "¥93,268": Decimal("93268"),
        "(123)": Decimal("-123"),
        "123-": Decimal("-123"),
        "１２３": Decimal("123"),
        "1.23456": Decimal("1.2346"),
        "1e3": Decimal("1000"),
        "５０%": Decimal("50"),
        "５０％": None,
        "12．5": Decimal("12.5"),
        "N/A": None,
        "soon": None,
        "123456789012345": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [("",), (None,)], "c string")
    v, g, r = number_grade("c")
    got = {row.c: (row.v, row.g, row.r) for row in df.select("c", v.alias("v"), g.alias("g"), r.alias("r")).collect()}
    for k, want in cases.items():
        assert got[k][0] == want, k
        assert got[k][1] == ("OK" if want is not None else "NG")
    assert got[""][2] == "SOURCE_RAW_NOT_FOUND" and got[None][2] == "SOURCE_RAW_NOT_FOUND"
    assert got["N/A"][2] == "INVALID_TYPE_CAST"


def test_date_parser_cases(spark):
    cases = {
        "2024/3/5": dt.datetime(2024, 3, 5),
        "2024-03-05 10:20": dt.datetime(2024, 3, 5, 10, 20),
        "2024/03/05 9:05:07": dt.datetime(2024, 3, 5, 9, 5, 7),
        "20240305": dt.datetime(2024, 3, 5),
        "03/05/2024": dt.datetime(2024, 3, 5),
        "2024年3月5日": dt.datetime(2024, 3, 5),
        "2024/3": dt.datetime(2024, 3, 1),
        " 2024/03/05 ": dt.datetime(2024, 3, 5),
        "soon": None,
        "2025/02/30": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    v, g, _ = date_grade("c")
    got = {row.c: row.v for row in df.select("c", v.alias("v")).collect()}
    assert got == cases


def _tokenize(text: str, tokens: dict[str, tuple[int, str]]) -> tuple[list[str], str]:
    """Brute force: at each position the longest token (ignoring case), else one leftover character."""
    out, left, i = [], "", 0
    low = text.lower()
    while i < len(text):
        best = None
        for tok, (iid, cd) in tokens.items():
            if low.startswith(tok, i) and (best is None or (len(tok), -iid) > (len(best[0]), -best[1][0])):
                best = (tok, (iid, cd))
        if best:
            out.append(best[1][1])
            i += len(best[0])
        else:
            left += text[i]
            i += 1
    return out, left


def test_token_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    # made up for the test: colour codes, aliases and run-together colour cells
    tokens = {"bk": (1, "BK"), "gold": (2, "GOLD"), "g": (3, "G"), "rd": (4, "RD"), "red": (5, "RD"), "pk": (6, "PK"), "bkg": (7, "BKG")}
    alphabet = ["BK", "gold", "G", "Rd", "RED", "pk", "zz", "x", "BKG", "o"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(300)] + ["BKgoldRD", "zz"]
    items = spark.createDataFrame(
        [(i, "COLOR", cd, cd, True) for i, cd in {v for k, v in tokens.items() if k != "red"}],
        "g_list_item_id long, g_list_group_cd string, g_item_cd string, g_item_label string, is_active boolean",
    )
    crosswalk = spark.createDataFrame(
        [("C1", "COLOR", "red", 4, True)], "group_company_cd string, g_list_group_cd string, source_attr_nm string, g_list_item_id long, is_active boolean"
    )
    records = spark.createDataFrame([(i, 1, "C1", s) for i, s in enumerate(texts)], "file_id int, line_no int, company_cd string, dial_color string")
    got = {i: ([], "") for i in range(len(texts))}
    for r in token_route(records, Tables(spark, "unused").with_frames(list_items=items, attr_crosswalk=crosswalk)).collect():
        seq, _ = got[r.file_id]
        got[r.file_id] = (seq, r.unmatched or "")
        if r.token_seq:
            seq.append((r.token_seq, r.g_item_cd))
    for i, s in enumerate(texts):
        want_seq, want_left = _tokenize(s, tokens)
        seq, left = got[i]
        assert [cd for _, cd in sorted(seq)] == want_seq, s
        assert left == want_left, s


def test_dense_number_equals_row_number_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [("C01", f"{rnd.randint(0, 40):05d}") for _ in range(600)] + [("C02", "00007")] * 300 + [("", "z"), ("C10", "Ａ")]
    keys = spark.createDataFrame(rows, "company_cd string, code string").distinct()
    got = dense_number(keys, ["company_cd", "code"], "n", start_after=10, parts=5)
    want = keys.withColumn("n", F.row_number().over(Window.orderBy("company_cd", "code")) + 10)
    assert sorted(got.collect()) == sorted(want.collect())


def test_carry_forward_equals_window_with_a_hot_key(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        key = "HOT" if i % 3 else f"K{rnd.randint(0, 30)}"
        val = None if rnd.random() < 0.4 else rnd.randint(0, 9)
        rows.append((key, i, val))
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = carry_forward(df, ["k"], ["o"], ["v"], parts=7)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev_v", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def _simulate_merge(batches: dict[str, list[dict]]) -> tuple[set, set]:
    """Brute force over each entity's ordered batches: stored values and active flags per key."""
    actions, gone = set(), set()
    for entity, seq in batches.items():
        stored, active = {}, set()
        for i, (file_id, attrs) in enumerate(seq):
            for key, val in attrs.items():
                if key not in stored:
                    act = "INSERT"
                elif key not in active:
                    act = "REACTIVATE"
                else:
                    act = "SKIP" if stored[key] == val else "UPDATE"
                actions.add((file_id, entity, key, act))
                stored[key] = val
            for key in list(active):
                if key not in attrs:
                    gone.add((file_id, entity, key))
            active = set(attrs)
    return actions, gone


def test_attribute_merge_matches_simulation(spark):
    rnd = random.Random(11)
    batches, brows, vrows = {}, [], []
    line = 0
    for e in ["P1", "P2", "HOT"]:
        seq = []
        for b in range(8 if e != "HOT" else 25):
            file_id = b * 10 + (1 if e == "P1" else 2 if e == "P2" else 3)
            line += 1
            attrs = {a: rnd.choice(["x", "X", None]) for a in ["BRAND", "SIZE", "COLOR"] if rnd.random() < 0.7}
            seq.append((file_id, attrs))
            brows.append((e, file_id, line, b + 1))
            for a, v in attrs.items():
                vrows.append((file_id, line, a, 1, v, None, None, None, None))
        batches[e] = seq
    bdf = spark.createDataFrame(brows, "entity string, file_id bigint, line_no int, batch_idx int")
    vdf = spark.createDataFrame(
        vrows,
        "file_id bigint, line_no int, attr_cd string, attr_seq smallint, value_text string, value_num decimal(12,2), "
        "value_date timestamp_ntz, value_cd string, unit_cd string",
    )
    acts, gone = attribute_merge(bdf, vdf, ["entity"])
    want_acts, want_gone = _simulate_merge(batches)
    assert {(r.file_id, r.entity, r.attr_cd, r.action) for r in acts.collect()} == want_acts
    assert {(r.file_id, r.entity, r.attr_cd) for r in gone.collect()} == want_gone


def test_dimension_upsert_actions(spark):
    cur = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, None, False)], "id int, nm string, act boolean")
    inc = spark.createDataFrame([(1, "a", True), (2, "B", True), (4, "d", True), (3, None, False)], "id int, nm string, act boolean")
    got = {r.id: (r.nm, r.action) for r in dimension_upsert(cur, inc, ["id"]).collect()}
    assert got == {1: ("a", "SKIP"), 2: ("B", "UPDATE"), 3: (None, "SKIP"), 4: ("d", "INSERT")}
    got = {r.id: r.action for r in dimension_upsert(inc, cur, ["id"]).collect()}
    assert got[4] == "KEEP"


def test_substring_match_join_path_equals_inline_path(spark):
    from goldleaf.operators.matching import substring_match

    # made up for the test: material cells and a MATERIAL dictionary with repeated, empty and null labels
    items = spark.createDataFrame(
        [
            (1, "MATERIAL", "SS", "ステンレス", True),
            (2, "MATERIAL", "GOLD", "ゴールド", True),
            (3, "MATERIAL", "K18", "K18", True),
            (4, "MATERIAL", "K18B", "K18", True),
            (5, "MATERIAL", "OLD", "ステンレス", False),
            (6, "MATERIAL", "NULL", None, True),
            (7, "OTHER", "SS2", "ステンレス", True),
            (8, "MATERIAL", "GG", "ゴールドゴールド", True),
        ],
        "g_list_item_id long, g_list_group_cd string, g_item_cd string, g_item_label string, is_active boolean",
    )
    feed = spark.createDataFrame(
        [
            (1, 1, "ステンレス/ゴールド"),
            (1, 2, "K18ゴールドゴールドK18"),
            (1, 3, None),
            (1, 4, ""),
            (1, 5, "K1"),
            (2, 1, "ゴールド"),
            (2, 1, "ゴールド"),
        ],
        "file_id long, line_no int, material string",
    )

    class OneTable(Tables):
        def read(self, name):
            return items

    t = OneTable(spark, "unused")
    assert sorted((r.line_no, r.g_list_item_id) for r in substring_match(feed, t).filter("file_id = 1").collect()) == [
        (1, 1), (1, 2), (2, 2), (2, 3), (2, 4), (2, 8)
    ]


def test_token_scan_takes_the_longest_token_in_any_case(spark):

    # made up for the test: a colour vocabulary with overlapping codes and per-company aliases
    items = spark.createDataFrame(
        [
            (1, "COLOR", "BLACK", "黒", True),
            (2, "COLOR", "BLUE", "青", True),
            (3, "COLOR", "BLUEBLACK", "青黒", True),
            (4, "COLOR", "RED", "赤", True),
            (5, "COLOR", "OLD", "旧", False),
            (6, "SIZE", "L", "L", True),
            (7, "COLOR", "SKY", "空", True),
            (8, "COLOR", "İNCİ", "真珠", True),
        ],
        "g_list_item_id long, g_list_group_cd string, g_item_cd string, g_item_label string, is_active boolean",
    )
    crosswalk = spark.createDataFrame(
        [
            (1, "C1", "COLOR", None, "クロ", "LABEL", 1, True),
            (2, "C1", "COLOR", None, "ブルー", "LABEL", 2, True),
            (3, "C2", "COLOR", None, "noir", "LABEL", 1, True),
            (4, "C2", "COLOR", None, "ROUGE", "LABEL", 5, True),
            (5, "C1", "COLOR", None, "赤色", "LABEL", 4, False),
        ],
        "map_id long, group_company_cd string, g_list_group_cd string, source_attr_id string, source_attr_nm string, "
        "match_mode string, g_list_item_id long, is_active boolean",
    )
    records = spark.createDataFrame(
        [
            (1, 1, "C1", "blueBlack/red"),
            (1, 2, "C1", "クロブルーxx"),
            (1, 3, "C2", "Noir et blue"),
            (1, 4, "C3", "redredBLUE"),
            (1, 5, "C1", "nothing here"),
            (1, 6, "C2", "　"),
            (1, 7, "C1", None),
            (1, 8, "C2", "ROUGEblack"),
            (1, 8, "C2", "ROUGEblack"),
            (1, 9, "C1", "赤色BLUEBLACKBLUE"),
            (1, 10, "C3", "ſkyİNCİx"),
        ],
        "file_id long, line_no int, company_cd string, dial_color string",
    )
    t = Tables(spark, "unused").with_frames(list_items=items, attr_crosswalk=crosswalk)
    rows = token_route(records, t).collect()
    got = {(r.line_no, r.token_seq): (r.g_item_cd, r.unmatched) for r in rows}
    assert len([r for r in rows if r.line_no == 8]) == 2
    assert (got[(10, 1)], got[(10, 2)]) == (("SKY", "x"), ("İNCİ", "x"))
    assert got[(1, 1)] == ("BLUEBLACK", "/")
    assert got[(1, 2)] == ("RED", "/")
    assert got[(2, 1)] == ("BLACK", "xx")
    assert got[(4, 3)] == ("BLUE", None)
    assert got[(5, 0)] == (None, "nothing here")


def test_prices_are_judged_after_rounding(spark):
    from goldleaf.functions.values import master_price, parse_number, price_overflows

    cells = spark.createDataFrame([("9999999999.995",), ("9999999999.994",), ("-10000000000",), ("12.345",), ("x",)], "raw string")
    number = parse_number("raw")
    got = {r.raw: (None if r.price is None else str(r.price), r.over) for r in cells.select("raw", master_price(number).alias("price"), price_overflows(number).alias("over")).collect()}
    assert got == {
        "9999999999.995": (None, True),
        "9999999999.994": ("9999999999.99", False),
        "-10000000000": (None, False),
        "12.345": ("12.35", False),
        "x": (None, False),
    }


def test_repeated_company_and_currency_codes_add_no_records(spark):
    from goldleaf.operators.lookups import resolve_currency

    companies = spark.createDataFrame([(2, "C1", "usd", True), (1, "C1", "jpy", True)], "group_company_id long, group_company_cd string, default_currency_cd string, is_active boolean")
    items = spark.createDataFrame([(i, "CURRENCY", "JPY", "yen", True) for i in (1, 2)], "g_list_item_id long, g_list_group_cd string, g_item_cd string, g_item_label string, is_active boolean")
    t = Tables(spark, "unused").with_frames(companies=companies, list_items=items)
    records = spark.createDataFrame([(1, "C1"), (2, "C9")], "file_id long, company_cd string")
    assert sorted((r.file_id, r.currency_cd) for r in resolve_currency(records, t).collect()) == [(1, "JPY"), (2, None)]


def test_only_fitting_time_layouts_are_tried_and_none_is_missed(spark):
    texts = ["2024/1/2", "2024/01/02 3:04", "2024/1/2 3:04:05", "2024-1-2", "2024-01-02 03:04", "20240102", "01/02/2024", "2024年1月2日", "2024/1", "+12024/1/2", "-2024-1-2", "2024/2/30", "2024.1.2", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    every = F.coalesce(*[F.try_to_timestamp("t", F.lit(f)).cast("timestamp_ntz") for f in DATE_FORMATS])
    found = rows.select(first_timestamp(F.col("t"), DATE_FORMATS).cast("string").alias("found"), every.cast("string").alias("wanted")).collect()
    assert [r.found for r in found] == [r.wanted for r in found]
    assert sum(r.found is not None for r in found) >= 9
