SELECT file_id,
       v[1] AS order_id, v[2]::INTEGER AS payment_sequential, v[3] AS payment_type,
       v[4]::INTEGER AS payment_installments, v[5]::DECIMAL(10, 2) AS payment_value,
       if(file_id = (SELECT min(file_id) FROM csv_lines WHERE target = 'order_payments'),
          'name', 'mapping') AS loaded_by
FROM ({{typed_lines}})
WHERE target = 'order_payments'
