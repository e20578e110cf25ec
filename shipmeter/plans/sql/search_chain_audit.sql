SELECT * FROM audited_searches
