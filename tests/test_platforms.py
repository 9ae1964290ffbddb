"""A further marketplace works from its description alone; the marketplace and its pages are made up."""

import datetime as dt
import json

import pytest

from shelfsync import platforms
from shelfsync.operators import paging, products
from shelfsync.operators.pages import classify_coded_pages, with_page_status
from shelfsync.platforms import Platform, Resource, text
from tests.pages_builder import page

CORNER_SHOP = Platform(
    title="Corner Shop", coded=True, paging="offset", signing="parameters", scanned="goods", products="goods", product_id="$.key",
    resources={"goods": Resource("$.reply.goods", total="$.reply.count", api_path="/goods")},
    fields={"platform_id": text("$.key"), "product_name": text("$.label")}, price=text("$.cost"))


STALL = {"name": "stall", "title": "Stall", "products": "$.items", "errors": {"at": "$.ok", "success": True, "message": "$.why"},
         "columns": {"platform_id": "$.no", "item_id": "$.no", "product_name": "$.names[0]", "stock": "$.left"}}


@pytest.mark.parametrize("change", [{"name": "Stall'"}, {"products": "$.items' OR"}, {"columns": {"product_name": "$.a"}},
                                    {"columns": {"platform_id": "$.a", "colour": "$.b"}}, {"paging": "guess"}])
def test_wrong_descriptions_are_refused(change):
    with pytest.raises(ValueError):
        platforms.from_description(STALL | change)
