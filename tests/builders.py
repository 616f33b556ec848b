"""Builders for small test tables. All chat turns, accounts and errors are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.plans.trees.table import TREES
from askloom.schemas import TABLES
from askloom.sources.tables import local_table

START = datetime(2025, 3, 3, tzinfo=UTC)
TREES_REF = dict(zip(("project_id", "dataset_id", "table_id"), TREES.split(".")))
SALES_TABLES = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "part": "p_partkey bigint, p_brand string, p_type string, p_size int",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderpriority string, o_orderdate date""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double,
        l_extendedprice double, l_discount double, l_returnflag string, l_shipdate date""",
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return local_table(spark, rows, TABLES[name])


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each table in ``data_dir``. Omitted tables get an empty file."""
    for name, ddl in (TABLES | SALES_TABLES).items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def conversation(
    conv_id: str, *messages: dict, start: int = 0, step: int = 1, **columns
) -> list:
    return [
        {
            "conv_id": conv_id,
            "seq": start + position * step,
            "ts": at(position),
            **columns,
            **message,
        }
        for position, message in enumerate(messages)
    ]


def user_message(text: str | None, **columns) -> dict:
    return {"user_message": {"text": text}, **columns}


def system_message(**members) -> dict:
    return {"system_message": members}


def text_message(text_type: str | None, *parts: str | None, **members) -> dict:
    return system_message(
        text={"text_type": text_type, "parts": list(parts)}, **members
    )


def answer(*parts: str | None, **members) -> dict:
    return text_message("FINAL_RESPONSE", *parts, **members)


def query(*tables: dict | None) -> dict:
    return system_message(
        data={
            "query": {"datasources": [{"bigquery_table_reference": t} for t in tables]}
        }
    )


def generated(sql: str) -> dict:
    return system_message(data={"generated_sql": sql})


def entry(question: str | None, sql: str | None) -> dict:
    return {"natural_language_question": question, "sql_query": sql}


def matched(question: str | None, sql: str | None) -> dict:
    return system_message(
        data={"matched_query": {"example_query": entry(question, sql)}}
    )


def job(job_id: str | None, destination: dict | None = None) -> dict:
    fields = {
        "job_id": job_id,
        "project_id": "p",
        "location": "EU",
        "destination_table": destination,
    }
    return system_message(data={"big_query_job": fields})


def result(name: str | None, columns: str, *rows: tuple | dict) -> dict:
    """A result message. ``columns`` reads like ``"species:STRING n:INTEGER"``."""
    fields = [
        dict(zip(("name", "type_"), column.split(":"))) for column in columns.split()
    ]
    column_names = [field["name"] for field in fields]
    data = [
        list(row.items() if isinstance(row, dict) else zip(column_names, row))
        for row in rows
    ]
    return system_message(
        data={"result": {"name": name, "data": data, "schema": {"fields": fields}}}
    )


def chart_request(result_name: str | None) -> dict:
    return system_message(chart={"query": {"data_result_name": result_name}})


def chart(config: dict | str | None, image: bytes | None = None) -> dict:
    config_json = json.dumps(config) if isinstance(config, dict) else config
    return system_message(
        chart={"result": {"vega_config": config_json, "image": {"data": image}}}
    )


def citation(sources: list[dict] | None, *anchors: tuple) -> dict:
    fields = ("start_offset_bytes", "end_offset_bytes", "source_ids")
    return {
        "sources": sources,
        "anchors": [
            {"text_message_anchor": dict(zip(fields, anchor))} for anchor in anchors
        ],
    }


def context(
    *example_queries: dict, tables: tuple = (TREES_REF,), instruction: str = "Be brief."
) -> dict:
    return {
        "system_instruction": instruction,
        "tables": list(tables),
        "example_queries": list(example_queries),
    }


def agent_name(agent_id: str) -> str:
    return f"projects/p/locations/global/dataAgents/{agent_id}"


def agent(agent_id: str, published_context: dict | None) -> dict:
    return {
        "name": agent_name(agent_id),
        "display_name": agent_id,
        "published_context": published_context,
    }


def change(
    change_id: int, agent_id: str | None, published_context: dict | None, **columns
) -> dict:
    return {
        "change_id": change_id,
        "submitted_at": at(change_id),
        "project_id": "p",
        "agent_id": agent_id,
        "display_name": f"change {change_id}",
        "published_context": published_context,
        **columns,
    }


def request(request_id: int, **columns) -> dict:
    return {
        "request_id": request_id,
        "ts": at(request_id),
        "transport": "native",
        "caller": "user:ann",
        "runtime_principal": "user:ann",
        "billing_project": "p",
        "table_name": TREES,
        **columns,
    }


def error(request_id: int, origin: str, text: str | None, after: float = 1) -> dict:
    return {
        "request_id": request_id,
        "ts": at(request_id + after),
        "origin": origin,
        "text": text,
    }


def grant(principal: str, role: str, resource: str) -> dict:
    return {"principal": principal, "role": f"roles/{role}", "resource": resource}


def part(
    subtype: str | None, text: str | None = None, data: dict | None = None
) -> dict:
    fields = {
        "text": text,
        "data": None if data is None else {"data": data},
        "metadata": subtype and {"gda_message": {"subType": subtype}},
    }
    return {name: value for name, value in fields.items() if value is not None}


def task(task_id: str, **members) -> dict:
    return {"task": {"id": task_id, "status": {"state": "WORKING"}, **members}}


def status(
    task_id: str, *parts: dict, state: str | None = "WORKING", **members
) -> dict:
    message = {"message": {"content": list(parts)}} if parts else {}
    return {
        "statusUpdate": {
            "taskId": task_id,
            "status": {"state": state, **message},
            **members,
        }
    }


def artifact(task_id: str, name: str | None, *parts: dict, **members) -> dict:
    content = {"name": name, "parts": list(parts)}
    return {"artifactUpdate": {"taskId": task_id, "artifact": content, **members}}


def response(
    response_id: str, request_id: int, body: list | bytes | None, **columns
) -> dict:
    if isinstance(body, list):
        body = json.dumps(body, ensure_ascii=False).encode()
    return {
        "response_id": response_id,
        "request_id": request_id,
        "turn_no": 1,
        "question": f"Question {response_id}?",
        "ingest_ts": at(request_id),
        "body": body,
        **columns,
    }


def line(line_id: int, payload: dict | str | None) -> dict:
    payload_json = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "line_id": line_id,
        "request_id": 1,
        "received_at": at(line_id),
        "payload": payload_json,
    }
