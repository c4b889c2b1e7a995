"""Menu cleaning on small invented menus with dirty cells."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from steeped import schema as S
from steeped.plans import menu as M


def menu(spark, rows, columns=("source_pos", "name", "price", "fruit", "tea")):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_pos' else 'string'}" for c in columns))


def test_clean_menu_strips_parses_and_maps(spark):
    raw = menu(spark, [(1, " Plum Tea ", "$1.50 ", " PLUM", "Milk "), (2, "\tFig\xa0", " 4.7", "", "GREEN"), (3, "x", "2.675", None, "oolong")])
    got = [tuple(r) for r in M.clean_menu(raw).collect()]
    assert got == [
        (1, "Plum Tea", D("1.50"), "plum", "milk tea"),
        (2, "Fig", D("4.70"), None, "green tea"),
        (3, "x", D("2.68"), None, "oolong"),
    ]


@pytest.mark.parametrize("price", ["abc", "$1,200.00", "5,50", "free", "", None])
def test_clean_menu_fails_on_any_bad_price(spark, price):
    raw = menu(spark, [(1, "ok", "1.00", "a", "b"), (2, "bad", price, "a", "b")])
    with pytest.raises(Exception):
        M.clean_menu(raw).collect()


def test_product_ids_follow_file_order_not_input_order(spark):
    raw = menu(spark, [(30, "c", "3", None, None), (10, "a", "1", None, None), (20, "b", "2", None, None)])
    got = [(r.product_id, r.product_name) for r in M.clean_menu(raw.repartition(3)).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_headers_accept_either_spelling(spark):
    both = spark.createDataFrame(
        [(1, "n", "pn", "1", "2.00")], "source_pos bigint, name string, product_name string, price string, unit_price string"
    )
    out = M.normalize_headers(both)
    assert out.columns == ["source_pos", "product_name", "unit_price"] and out.first().product_name == "pn"
    short = menu(spark, [(1, "n", "1")], ("source_pos", "name", "price"))
    assert M.normalize_headers(short).columns == ["source_pos", "product_name", "unit_price"]
    cleaned = M.clean_menu(short).first()
    assert cleaned.fruit is None and cleaned.tea is None


def test_menu_to_recipe_and_resolution(spark):
    raw = menu(spark, [(1, "a", "1", "", "oolong"), (2, "b", "1", "FIG", "milk"), (3, "c", "1", "kiwi", "kiwi")])
    recipe = M.menu_to_recipe(M.number_menu(raw))
    assert sorted(tuple(r) for r in recipe.collect()) == [
        (1, "oolong", D("1.0")),
        (2, "fig", D("1.0")),
        (2, "milk tea", D("1.0")),
        (3, "kiwi", D("1.0")),
        (3, "kiwi", D("1.0")),
    ]
    inventory = spark.createDataFrame([(2, "Fig", D("1.0")), (7, "Milk Tea ", D("1.0")), (8, "OOLONG", D("0.0"))], S.INVENTORY)
    resolved = sorted(tuple(r) for r in M.resolve_ingredients(recipe, inventory).collect())
    assert resolved == [(1, 8, D("1.0")), (2, 2, D("1.0"))]


def test_canonicalize_keeps_null_and_empty(spark):
    raw = menu(spark, [(1, "a", "1", None, None), (2, "a", "1", None, "  "), (3, "a", "1", None, "MILK TEA")])
    assert [r.tea for r in M.canonicalize(raw).orderBy("source_pos").collect()] == [None, "", "milk tea"]


def test_quarantine_reports_bad_price_before_empty_name(spark):
    raw = menu(spark, [(1, " ", "abc", None, None), (2, "\t", "1.00", None, None), (3, "ok", "$2", None, None)])
    got = [tuple(r)[:3] for r in M.quarantine_menu(M.number_menu(raw)).orderBy("source_pos").collect()]
    assert got == [(1, "rejected", "bad_price"), (2, "rejected", "empty_name"), (3, "accepted", None)]


def test_upsert_preview_actions(spark):
    products = spark.createDataFrame([(1, "a", D("1.00")), (2, "b", D("2.00")), (9, "z", D("9.00"))], S.PRODUCTS)
    raw = menu(spark, [(1, "a", "1.00", None, None), (2, "B", "2.00", None, None), (3, "c", "bad", None, None), (4, "d", "4", None, None)])
    preview = M.upsert_preview(products, M.product_batch(M.number_menu(raw)))
    assert [(r.product_id, r.action) for r in preview.collect()] == [(1, "unchanged"), (2, "update"), (4, "insert"), (9, "kept")]
