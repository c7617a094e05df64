"""A hand-sized catalog written as CSV files, with the results worked out by hand.

The rows are made up for the test: doubled quotes, a null speaker and
title, a null key, a talk with two images, repeated and mis-cased tags, an
orphan tag row, a repeated edge, a dangling source and a null target.
"""

import os

import pytest

from lectern.functions.requests import request_status

FILES = {
    "final_list.csv": '''id,slug,speakers,title,url
1,fair-cities,Ana Diaz,"Cities, made ""fair""",https://example.org/t/1
2,open-budgets,Bo Chen,Open budgets,https://example.org/t/2
3,sleep,,Sleep,https://example.org/t/3
4,moons,Dee Roy,,https://example.org/t/4
5,untagged,Eli Moss,Untagged,https://example.org/t/5
6,soil,Fay Oka,Soil,https://example.org/t/6
10,diets,Gus Lund,Diets,https://example.org/t/10
,no-key,Hal Ito,No key,https://example.org/t/none
''',
    "details.csv": """id,unused,description,duration,publishedAt
1,x,"Streets, parks and clinics",600,2024-01-01T00:00:00Z
2,x,Who spends what,720,2024-01-02T00:00:00Z
3,x,Why we rest,540,2024-01-03T00:00:00Z
4,x,Ice and orbits,480,2024-01-04T00:00:00Z
6,x,,300,2024-01-06T00:00:00Z
10,x,What we eat,660,2024-01-10T00:00:00Z
""",
    "images.csv": """id,url
1,https://example.org/i/1.jpg
2,https://example.org/i/2b.jpg
2,https://example.org/i/2a.jpg
3,https://example.org/i/3.jpg
""",
    "tags.csv": """id,tag
1,society
1,health
2,politics
2,economics
2,society
3,health
3,health
4,space
4,Society
6,sustainability
6,
10,health
10,health
99,society
""",
    "related_videos.csv": """id,related_id
1,6
2,6
2,6
3,6
4,6
10,6
99,6
1,5
2,5
2,3
1,3
5,1
3,
""",
}

L = ["1", "10", "2", "2", "3", "4", "99"]


def _four(i):
    return i["talks"], i["details"], i["images"], i["tags"]


def test_quarantine_tables_split_the_inputs(spark, tmp_path):
    from tests.conftest import data_root

    from lectern.plans.serving import split_details, split_requests
    from lectern.sources.tables import load_inputs, load_requests

    small = os.path.join(data_root(), "sf0.001")
    passed = split_details(spark, small, str(tmp_path / "bad_details"))
    bad = spark.read.parquet(str(tmp_path / "bad_details"))
    assert passed.count() + bad.count() == load_inputs(spark, small).details.count()
    kept = split_requests(spark, small, str(tmp_path / "bad_requests"))
    set_aside = spark.read.parquet(str(tmp_path / "bad_requests"))
    assert kept.select("request_id").distinct().count() + set_aside.count() == (
        load_requests(spark, small).select("request_id").distinct().count()
    )
    assert kept.join(set_aside.select("request_id"), "request_id").count() == 0
