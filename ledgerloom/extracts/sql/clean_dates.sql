SELECT page_id, record_number,
       record ->> 'DOCUMENT_DATE' AS document_date_sent, record ->> 'POSTING_DATE' AS posting_date_sent,
       record ->> 'CLEARING_DATE' AS clearing_date_sent, document_date, posting_date, clearing_date
FROM ${page_records}
JOIN ${gl_records} USING (page_id, record_number)
