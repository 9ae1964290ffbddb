"""SQL over the catalog, and stock by SKU and place. All products here are made up."""
from shelfsync.operators.products import sku_inventory
from shelfsync.sources.tables import read_table
from tests.pages_builder import page, pages_df


def test_inventory_lists_every_entry_of_the_last_observation(spark):
    shopee = lambda stock: {"error": "", "response": {"item_list": [{"item_id": 1, "item_sku": "", "stock_info_v2": {"seller_stock": stock}}]}}
    lazada = {"code": "0", "data": {"products": [{"item_id": 1, "skus": [{"SellerSku": "A", "quantity": "4"}, {"SellerSku": "A", "quantity": 5}, {"quantity": None}]},
                                                 {"item_id": 2, "skus": []}, {"item_id": 3, "skus": [{"SellerSku": "C", "quantity": "many"}]}, {"item_id": None, "skus": [{"quantity": 1}]}]}}
    pages = [page(1, "shopee", "item_detail", shopee([{"location_id": "X", "stock": 7}])), page(2, "shopee", "item_detail", shopee([{"location_id": "S", "stock": 2}, {"stock": 0}])),
             page(3, "lazada", "products", lazada)]
    got = sorted((r.store_id, r.platform_id, r.entry_no, r.sku, r.location_id, r.stock, r.product_stock) for r in sku_inventory(pages_df(spark, pages + pages[:1])).collect())
    assert got == [("lazada", "1", 0, "A", None, 4, 9), ("lazada", "1", 1, "A", None, 5, 9), ("lazada", "1", 2, None, None, None, 9), ("lazada", "3", 0, "C", None, None, None),
                   ("shopee", "1", 0, "", "S", 2, 2), ("shopee", "1", 1, "", None, 0, 2)]
