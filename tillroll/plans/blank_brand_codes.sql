SELECT DISTINCT BRAND_CD, BRAND_NM FROM B WHERE BRAND_CD IS NULL OR trim(BRAND_CD, ' ') = ''
ORDER BY BRAND_CD DESC NULLS LAST, BRAND_NM NULLS LAST
