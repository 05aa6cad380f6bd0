SELECT order_id, order_status, order_amount, total_attempts, failed_attempts, successful_attempts, attempt_outcome FROM attempts
