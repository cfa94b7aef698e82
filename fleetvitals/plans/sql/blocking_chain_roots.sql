WITH RECURSIVE waits AS (
    SELECT site, snapshot, db_name, inst_id, sid, coalesce(blocking_instance, inst_id) AS on_inst,
           blocking_session AS on_sid
    FROM db_sessions WHERE blocking_session IS NOT NULL
), chains AS (
    SELECT w.site, w.snapshot, w.db_name, w.inst_id, w.sid, if(b.sid IS NULL, 'GONE', 'ROOT') AS outcome,
           on_inst AS root_inst_id, on_sid AS root_sid, 1::BIGINT AS depth
    FROM waits w LEFT JOIN db_sessions b
      ON w.site = b.site AND w.snapshot = b.snapshot AND w.db_name = b.db_name AND on_inst = b.inst_id
      AND on_sid = b.sid
    WHERE b.blocking_session IS NULL
    UNION ALL
    SELECT site, snapshot, db_name, w.inst_id, w.sid, outcome, root_inst_id, root_sid, depth + 1
    FROM waits w JOIN chains c USING (site, snapshot, db_name) WHERE on_inst = c.inst_id AND on_sid = c.sid
)
SELECT site, snapshot, db_name, inst_id, sid, coalesce(outcome, 'CYCLE') AS outcome, root_inst_id, root_sid, depth,
       nullif(count(depth) OVER (PARTITION BY site, snapshot, db_name, root_inst_id, root_sid), 0) AS root_waiters
FROM waits LEFT JOIN chains USING (site, snapshot, db_name, inst_id, sid)
