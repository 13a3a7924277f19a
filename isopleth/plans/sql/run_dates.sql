-- uses: dated_runs
SELECT run_id, job, run_day AS run_date, release_at, release_at <= started AS released FROM dated_runs
