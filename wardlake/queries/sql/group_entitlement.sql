SELECT reader,
       reader IN (SELECT principal FROM group_members WHERE group_name = 'phi_authorized_users')
           AS authorized
FROM (SELECT principal AS reader FROM group_members UNION SELECT 'visitor')
