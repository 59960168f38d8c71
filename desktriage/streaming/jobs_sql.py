"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from desktriage.plans.stages_sql import INTAKE_CTES, render_each
from desktriage.plans.votes_sql import VOTE_SOFT, VOTE_CTES
from desktriage.sources.schemas import TICKET_FIELDS

STREAM_TICKET_INTAKE = f"""
    WITH {INTAKE_CTES}
    SELECT ticket_id, record_id, {render_each("{0}", TICKET_FIELDS[1:])}, count(*) OVER (PARTITION BY ticket_id) AS n_records
    FROM accepted QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY record_id) = 1"""

STREAM_SOFT_VOTE = (
    f"SELECT case_id, predicted, confidence, n_members FROM ({VOTE_SOFT})"
)

STREAM_MEMBER_ACCURACY = f"WITH {VOTE_CTES} SELECT * FROM members WHERE n_cases > 0"
