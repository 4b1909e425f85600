"""A small made-up delivery in CSV: null tokens, the corrupt country, quotes, line breaks, and blank columns and rows of the rate sheet."""

from __future__ import annotations

import tempfile

from pledgeworks.plans.delivery import import_csv_delivery

CAMPAIGNS = '''id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real
1,"a ""b"", \\c
d ",Painting,Art,EUR,2017-06-01,100.1,2017-05-01 10:00:00,5.0,failed,1,"N,0""",,5.0,5.0
2,NA,Painting,Art,PLN,2017-06-02,7,2017-05-01 10:00:00,0.1,failed,1,PL,,5.0,5.0
3,x,Painting,Art,EUR,2017-02-30,7,2017-01-01 10:00:00,0.1,failed,1,DE,,5.0,5.0
'''
RATES = "rate_date;EUR;USD;;\n01/06/2017;1.5;1;;\n;;;;\n01/06/2017;1.5;1;;\n"


def test_delivery_is_typed_and_priced(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in (("campaigns.csv", CAMPAIGNS), ("rates.csv", RATES)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    got = {r.id: r for r in import_csv_delivery(spark, f"{folder}/campaigns.csv", f"{folder}/rates.csv", f"{folder}/out").collect()}
    assert got[1].name == 'a "b", \\c\nd ' and got[1].country == 'N,0"' and got[1].goal_usd == 100.1 * 1.5
    assert got[2].name is None and got[2].rate is None and set(got) == {1, 2}
    assert [(r.id, r.reason) for r in spark.read.parquet(f"{folder}/out/quarantine").collect()] == [(3, "bad_deadline")]
