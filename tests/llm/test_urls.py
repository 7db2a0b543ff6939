import random

from pyspark.sql import functions as F

from vidlake.llm import urls

RULES = ([urls.Rule(f"site{k}.{end}", "/ads/", "block") for k, end in enumerate(["com", "net", "org", "com"])]
         + [urls.Rule(f"site{k}.{end}", "/docs/", "allow") for k, end in enumerate(["com", "net", "org", "com"])])


def made_up_url(rng, host, bad):
    word = "".join(rng.choices("0123456789" if bad else "abcdef", k=rng.randint(8, 14)))
    return f"http://{host}/{'ads' if bad else 'docs'}/{word}"


def test_paths_decide_for_hosts_without_a_rule(spark):
    rng = random.Random(1)
    rows = [(made_up_url(rng, f"site{k % 4}.{['com', 'net', 'org', 'com'][k % 4]}", k % 3 == 0), None) for k in range(900)]
    rows += [(made_up_url(rng, f"new{k}.{rng.choice(['com', 'net', 'info'])}", bad), bad)
             for k in range(300) for bad in [rng.random() < 0.4]]
    judged = urls.judge(spark.createDataFrame(rows, "url string, bad boolean"), RULES).where("bad is not null")
    right = judged.agg(F.avg(((F.col("verdict") == "block") == F.col("bad")).cast("int"))).first()[0]
    assert right > 0.95


def test_one_rule_does_not_block_a_top_level_domain(spark):
    rng = random.Random(2)
    rules = [urls.Rule("net", "/", "block"), urls.Rule("ok.net", "/en/", "allow"), urls.Rule("bad.com", "/de/", "block"),
             urls.Rule("org", "/fr/", "allow")]
    hosts = ["a.net", "ok.net", "bad.com", "b.org", *("x" * k + ".com" for k in range(1, 12))]
    rows = [(f"http://{rng.choice(hosts)}/{rng.choice(['de', 'en', 'fr'])}/{rng.randrange(10 ** rng.randint(1, 9))}",) for _ in range(1500)]
    judged = urls.judge(spark.createDataFrame(rows, "url string"), rules)
    share = judged.where("rule is null and host like '%.com'").agg(F.avg((F.col("verdict") == "block").cast("int"))).first()[0]
    assert share < 0.9
    assert judged.limit(0).count() == 0
