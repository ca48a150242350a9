"""Token encoding of named fields and packed text."""


from catlogit.functions import tokens


def _packed(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "features string")
    return [r[0] for r in df.select(tokens.packed_tokens("features")).collect()]


def test_packed_missing_fields(spark):
    # Rows with empty positions.
    got = _packed(spark, ["y,q,s", "y,q,", ",q,s", ",q,", ",,"])
    assert got == [["1#y", "2#q", "3#s", "bias"], ["1#y", "2#q", "bias"],
                   ["2#q", "3#s", "bias"], ["2#q", "bias"], ["bias"]]


def test_packed_edge_cases(spark):
    got = _packed(spark, ["", "a,a", " ,x#y", None, "a,,c,"])
    assert got == [["bias"], ["1#a", "2#a", "bias"], ["1# ", "2#x#y", "bias"], ["bias"],
                   ["1#a", "3#c", "bias"]]


def test_named_fields_keep_text_exactly(spark):
    df = spark.createDataFrame(
        [(" x", "X", "a,b", 1, None, 0), (None, "", None, None, None, None)],
        "item string, item_group string, brand string, flag_a int, flag_b int, flag_c int")
    got = [r[0] for r in df.select(tokens.field_tokens(*tokens.IMPRESSION_FIELDS)).collect()]
    assert got == [["1# x", "2#X", "3#a,b", "4#1", "6#0", "bias"], ["bias"]]


def test_pack_fields_and_field_count(spark):
    df = spark.createDataFrame([("a", None, "c", 1, 0, None)],
                               "item string, item_group string, brand string, "
                               "flag_a int, flag_b int, flag_c int")
    packed = df.select(tokens.pack_fields(*tokens.IMPRESSION_FIELDS).alias("p"))
    assert packed.first()[0] == "a,,c,1,0,"
    counts = spark.createDataFrame([("a,,c",), ("",), (None,), ("a,b,",)], "f string")
    assert [r[0] for r in counts.select(tokens.packed_field_count("f")).collect()] == [3, 0, 0, 3]


def test_token_position(spark):
    df = spark.createDataFrame([("1#a",), ("12#b#c",), ("bias",)], "feature string")
    assert [r[0] for r in df.select(tokens.token_position("feature")).collect()] == [1, 12, None]
    assert [r[0] for r in df.select(tokens.token_field("feature")).collect()] == ["1", "12", "bias"]


def test_token_lists_are_compiled(spark):
    """Functions over arrays with a lambda are interpreted for each row, which took most of the time of reading a log."""
    rows = spark.createDataFrame([("x", None), ("", "y"), (None, "")], "a string, b string").select(tokens.named_tokens("a", "b"))
    assert [r.tokens for r in rows.collect()] == [["1#x", "bias"], ["2#y", "bias"], ["bias"]]
    assert "lambda" not in rows._jdf.queryExecution().optimizedPlan().toString()
