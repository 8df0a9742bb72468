SELECT BRAND_ID, ITEM_BARCODE, CPG, BRAND_CD, BRAND_NM, CATEGORY_CD, CATEGORY_NM, TOP_BRAND_IND FROM B
