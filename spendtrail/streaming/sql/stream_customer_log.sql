-- The stream must end with the same log as a batch run.
SELECT * FROM ($customer_log)
