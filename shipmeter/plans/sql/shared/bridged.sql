-- Each pull request once per row of the bridge.
SELECT teamName, facts.*
FROM facts
JOIN entries USING (repo)
JOIN teams_to_show USING (teamName)
