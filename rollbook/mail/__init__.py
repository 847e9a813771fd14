"""Messages and follow-ups for teachers. Sending is left to a mailer that reads the outboxes."""
