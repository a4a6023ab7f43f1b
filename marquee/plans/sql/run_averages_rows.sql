-- The per-setting run averages.
-- needs: run_averages
SELECT * FROM run_averages
