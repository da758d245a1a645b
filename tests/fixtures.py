"""Small hand-written export lines.  Every row is made up for the tests."""

from __future__ import annotations

import datetime

CLASS_LINES = [
    "1,Fall 2030,Oak 101,MWF,x,x,Intro Logic,40,60",
    "2,Fall 2030,Oak 10,TTH,x,x,IntroLogic,20,41",
    "3,Fall 2030,Elm_A 1,M-F,x,x,Algebra,60,100",
    "4,Fall 2030,Carr 2,TH,x,x,Drawing,10,149",
    "5,Fall 2030,Pine 3,UNKWN,x,x,Seminar,5,150",
    "6,Fall 2030,Arr Arr,MWF,x,x,Thesis,900,120",
    "7,Fall 2030,unknown,MWF,x,x,Thesis,900,120",
    '8,Fall 2030,Oak 101,S,x,x,"Law, Ethics",900,10',
    "9,Fall 2030,Oak 101,S,x,x,Algebra,900,",
    "10,Spring 2031,Oak 101,MW,x,x,Algebra,0,30,,",
    "11,Spring 2031,Pine 3,arr,x,x,Drawing,0,20",
    "12,Summer 2031,Oak 101,F-M,x,x,Algebra,7,120",
    "13,Summer 2031,Elm 1,S,x,x,Drawing,n/a,110",
]

DEPARTMENT_LINES = [
    "1,x,x,Fall 2030,MTH,Oak 101,x,x,x,x,x",
    "2,x,x,Fall 2030,MTH,Oak 10,x,x,x,x,x",
    "3,x,x,Fall 2030,ART,Elm 1,x,x,x,x,x",
    "4,x,x,Fall 2030,A RT, Elm 1,x,x,x,x,x",
    "5,x,x,Fall 2030,ART,Carr 2,x,x,x,x,x",
    "6,x,x,Fall 2030,LAW,Pine 3/4,x,x,x,x,x",
    "7,x,x,Fall 2030,BIO,Unknwn,x,x,x,x,x",
    "8,x,x,Fall 2030,GEO,Elm 1,x,x,x",
    "9,x,x,Spring 2031,MTH,Oak 101,x,x,x,x,x",
    "10,x,x,Spring 2031,MTH,Elm 1,x,x,x,x,x",
    "11,x,x,Spring 2031,ART,,x,x,x,x,x",
]

LINE_SCHEMA = "line_id bigint, source_file string, received_at timestamp, line string"


def line_rows(lines, source="feed_203001.csv", start=None, step_hours=1):
    start = start or datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)
    return [(i + 1, source, start + datetime.timedelta(hours=i * step_hours), text)
            for i, text in enumerate(lines)]


def lines_df(spark, lines, **kw):
    return spark.createDataFrame(line_rows(lines, **kw), LINE_SCHEMA)
