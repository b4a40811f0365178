-- uses: accumulating_snapshot
SELECT Servicio_ID_Operacional AS servicio_id, requested_at,
       requested_at + INTERVAL 30 MINUTE AS deadline, assigned_at
FROM accumulating_snapshot
WHERE deadline < (SELECT max(event_time) FROM linked_events)
  AND coalesce(assigned_at > deadline, true)
