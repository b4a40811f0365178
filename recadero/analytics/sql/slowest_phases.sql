-- uses: phase_delays
SELECT * FROM phase_delays ORDER BY 2 DESC, 1 LIMIT 10
