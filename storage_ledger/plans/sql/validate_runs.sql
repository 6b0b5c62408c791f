-- Each logged run with the error it stops on when its project is null or blank.
SELECT run_id, scope_project,
       CASE WHEN scope_project IS NULL OR regexp_matches(scope_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')
            THEN 'GCP_PROJECT_ID environment variable must be set' END AS error
FROM collection_runs
