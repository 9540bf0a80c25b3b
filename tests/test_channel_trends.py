from tessera.plans.channel_trends import channel_name_repair


def test_names_are_matched_without_accents_case_and_extra_blanks(spark):
    channels = spark.createDataFrame([(1, "social media"), (2, "e-mail"), (3, "E mail")], "channel_id long, name string")
    # Made-up texts: accents (composed and not), tabs, no-break spaces, and ones that fit no or several names.
    texts = [" Sociál_media", "SOCIÁL\t- media ", "socialmedia", " ", "E_MAIL", "social media", None]
    rows = spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts + texts[:1])], "customer_id long, channel string")
    got = {r.channel: (r.channel_id, r.name, r.n_rows, r.n_customers) for r in channel_name_repair(rows, channels).collect()}
    assert got == {texts[0]: (1, "social media", 2, 2), texts[1]: (1, "social media", 1, 1),
                   "socialmedia": (None, None, 1, 1), " ": (None, None, 1, 1), "E_MAIL": (None, None, 1, 1)}
