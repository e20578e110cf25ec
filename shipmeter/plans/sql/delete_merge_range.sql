SELECT * FROM pull_requests
WHERE mergedAt NOT BETWEEN '2024-03-09 12:00:00+00' AND '2024-04-02 00:00:00+00'
