"""Brand parent chains: roots, depths and cycles."""

from tillroll.plans.hierarchy import brand_hierarchy_roots


def test_roots_depths_and_cycles(spark):
    # A made-up parent list: a chain of six links, duplicate and differently cased copies of a
    # link, a name that is its own parent, a two-name loop and a name leading into that loop.
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "g"),
             ("A ", "b"), ("x", "y"), ("X", "Y"), ("self", "self"), ("p", "q"), ("q", "p"), ("into", "p"),
             ("m", "z2"), ("m", "z1")]
    df = spark.createDataFrame(links, "brand_name string, parent_name string")
    got = {r.NAME: (r.ROOT_NM, r.DEPTH) for r in brand_hierarchy_roots(df).collect()}
    assert got["A"] == ("G", 6)
    assert got["E"] == ("G", 2)
    assert got["F"] == ("G", 1)
    assert got["X"] == ("Y", 1)
    assert got["M"] == ("Z1", 1)
    for name in ("SELF", "P", "Q", "INTO"):
        assert got[name] == (None, None)
    assert len(got) == 12
