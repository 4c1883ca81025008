-- Products per board status and day.
SELECT due_date, status, count(*)::BIGINT AS products FROM history GROUP BY due_date, status
