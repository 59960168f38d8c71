"""DuckDB reference queries for the ticket store jobs."""

from desktriage.layout import MEASURE_COLUMNS
from desktriage.plans.stages_sql import (
    INTAKE_CTES,
    JOINED_CTES,
    FLOAT_MEASURES,
    render_each,
    first_row_per_ticket,
)
from desktriage.sources.schemas import METADATA_FIELDS, METRIC_FIELDS, TICKET_FIELDS

_INTEGER_MEASURES = [name for name in MEASURE_COLUMNS if name not in FLOAT_MEASURES]

LOAD_TICKET_STORE = f"""
    WITH {INTAKE_CTES}
    SELECT * REPLACE ({render_each("CASE WHEN {0} = floor({0}) THEN try_cast({0} AS BIGINT) END AS {0}", _INTEGER_MEASURES)})
    FROM (SELECT row_number() OVER (ORDER BY record_id) AS id,
        {render_each("{0}", TICKET_FIELDS + METRIC_FIELDS + METADATA_FIELDS)} FROM accepted)"""

QUARANTINE_REASONS = f"""
    WITH {INTAKE_CTES}
    SELECT record_id, ticket_id,
        CASE WHEN ticket_id IS NULL THEN 'missing ticket_id' WHEN customer_id IS NULL THEN 'missing customer_id'
            WHEN department IS NULL THEN 'missing department' WHEN priority IS NULL THEN 'missing priority'
            ELSE 'invalid created_at' END AS reason
    FROM records ANTI JOIN accepted USING (record_id)"""

STORE_SUMMARY = """
    SELECT 'rows' AS section, 'tickets' AS item, count(*) AS n FROM tickets
    UNION ALL SELECT 'rows', 'customer_metrics', count(*) FROM customer_metrics
    UNION ALL SELECT 'rows', 'ticket_metadata', count(*) FROM ticket_metadata
    UNION ALL SELECT 'department', department, count(*) FROM tickets GROUP BY department
    UNION ALL SELECT 'priority', priority, count(*) FROM tickets GROUP BY priority
    UNION ALL SELECT 'nulls', 'ticket_text', count(*) FROM tickets WHERE ticket_text IS NULL"""

LOAD_WIDE_TICKETS = f"WITH {JOINED_CTES} SELECT * FROM wide"

DEDUP_TICKETS = f"WITH {JOINED_CTES} SELECT * FROM deduplicated"

MERGE_NEW_TICKETS = f"""
    WITH {INTAKE_CTES}
    SELECT ticket_id, 'store' AS origin, id AS source_id, {render_each("{0}", TICKET_FIELDS[1:])} FROM {first_row_per_ticket("tickets")}
    UNION ALL SELECT ticket_id, 'intake', record_id, {render_each("{0}", TICKET_FIELDS[1:])}
    FROM accepted ANTI JOIN tickets USING (ticket_id)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY record_id) = 1"""
