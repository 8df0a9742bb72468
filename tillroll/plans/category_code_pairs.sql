SELECT DISTINCT CATEGORY_NM, CATEGORY_CD FROM B
