"""The nightly backfill against a night-by-night simulation in plain Python (sf0.001)."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq

from quayside.plans import jobs

FIRST, LAST = date(2024, 1, 2), date(2026, 1, 1)


def _title(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:] for w in s.strip(" ").lower().split(" "))


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _night(wm):
    if wm is None:
        return None
    n = max(FIRST, wm + timedelta(days=1))
    return n if n <= LAST else None


def _latest(rows, key, order, others):
    """Per key the row with the greatest order value, ties by the other columns ascending."""
    def sort_key(r):
        return tuple((v is not None, v) for v in [r[c] for c in others])
    best = {}
    for r in sorted(rows, key=sort_key):
        k = r[key]
        if k not in best or (r[order] is not None and (best[k][order] is None or
                                                     r[order] > best[k][order])):
            best[k] = r
    return best


def _scd2_count(by_night, key, tracked):
    current, total = {}, 0
    for night in sorted(by_night):
        for k, row in by_night[night].items():
            old = current.get(k)
            if old is None or any(o is not None and n is not None and o != n
                                  for o, n in ((old[c], row[c]) for c in tracked)):
                current[k] = row
                total += 1
    return total


def _simulate(folder):
    cust = [dict(r, datasource="store-a") for r in _rows(folder, "a_customers")] + [
        dict(CustomerID=r["CustID"], FirstName=r["FName"], LastName=r["LName"],
             Email=r["EmailAddr"], Phone=r["PhoneNum"], Address=r["Street"], City=r["Town"],
             State=r["Region"], ZipCode=r["PostalCode"], CreatedDate=r["CreateDt"],
             ModifiedDate=r["UpdateDt"], datasource="store-b")
        for r in _rows(folder, "b_customer_info")]
    cols = ["CustomerID", "FirstName", "LastName", "Email", "Phone", "Address", "City", "State",
            "ZipCode", "CreatedDate", "datasource"]
    nights = {}
    for r in cust:
        r = dict(r, FirstName=_title(r["FirstName"]), LastName=_title(r["LastName"]),
                 City=_title(r["City"]), key=f"{r['CustomerID']}-{r['datasource']}")
        n = _night(r["ModifiedDate"])
        if n is not None:
            nights.setdefault(n, []).append(r)
    per_night = {n: _latest(rows, "key", "ModifiedDate", cols) for n, rows in nights.items()}
    customers = _scd2_count(per_night, "key", ["FirstName", "LastName", "Email", "Phone",
                                               "Address", "City", "State", "ZipCode"])

    prod = [dict(r, datasource="store-a") for r in _rows(folder, "a_products")] + [
        dict(ProductID=r["ProdID"], ProductName=r["ProdName"], Category=r["Cat"],
             SubCategory=r["SubCat"], Price=r["ListPrice"], StockQty=r["AvailableQty"],
             Supplier=r["VendorName"], CreatedDate=r["CreateDt"], ModifiedDate=r["UpdateDt"],
             datasource="store-b") for r in _rows(folder, "b_product_catalog")]
    pcols = ["ProductID", "ProductName", "Category", "SubCategory", "Price", "StockQty",
             "Supplier", "CreatedDate", "datasource"]
    pnights = {}
    for r in prod:
        r = dict(r, ProductName=_title(r["ProductName"]), Category=_title(r["Category"]),
                 SubCategory=_title(r["SubCategory"]), key=f"{r['ProductID']}-{r['datasource']}")
        n = _night(r["ModifiedDate"])
        if n is not None:
            pnights.setdefault(n, []).append(r)
    products = _scd2_count({n: _latest(rows, "key", "ModifiedDate", pcols)
                            for n, rows in pnights.items()}, "key",
                           ["ProductName", "Category", "SubCategory", "Price", "StockQty",
                            "Supplier"])

    orders = {f"{r['OrderID']}-store-a" for r in _rows(folder, "a_orders")
              if _night(r["ModifiedDate"]) is not None}
    orders |= {f"{r['OrdID']}-store-b" for r in _rows(folder, "b_order_log")
               if _night(r["UpdateDt"]) is not None}

    lines = [(f"{r['OrderItemID']}-store-a", _night(r["InsertDate"]))
             for r in _rows(folder, "a_order_items")]
    lines += [(f"{r['DetailID']}-store-b", _night(r["CreateDt"]))
              for r in _rows(folder, "b_order_details")]
    first = {}
    for k, n in lines:
        if n is not None:
            first[k] = min(first.get(k, n), n)
    items = sum(1 for k, n in lines if n is not None and n == first[k])

    reviews = _rows(folder, "review_landing")
    ids = {r["ReviewID"] for r in reviews if r["ReviewID"]}
    has_null = any(not r["ReviewID"] for r in reviews)
    nights_run = (LAST - FIRST).days + 1
    return {"customers": customers, "products": products, "orders": len(orders),
            "order_items": items,
            "product_reviews": len(ids) + (nights_run if has_null else 0),
            "product_categories": len(_rows(folder, "a_product_categories"))
            + len(_rows(folder, "b_product_categories"))}


def test_nightly_backfill_matches_a_night_by_night_simulation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.table_name: r.row_count for r in
           jobs.daily_refresh_replay_job(spark, folder, FIRST, LAST).collect()}
    want = _simulate(folder)
    assert {k: got[k] for k in want} == want
